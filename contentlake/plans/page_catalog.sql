-- One wide row per page with the five metadata attributes pivoted.
WITH dict AS (SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name),
attr AS (
  SELECT v.contentid, d.name, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name IN ('PageUID', 'PageAppUID', 'PageReplaceAlias', 'PageDoUpdate', 'PageDefaultParentAlias')
  GROUP BY ALL)
SELECT c.id, nullif(c.parent, 0) AS parent, c.alias, c.pagetitle AS title, c.introtext AS intro, c.content,
  c.template, c.menuindex AS menu_index, coalesce(c.hidemenu, 0) <> 1 AS menu_visible, c.published, c.deleted,
  (SELECT CASE WHEN n = 1 THEN value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageUID') AS uid,
  (SELECT CASE WHEN n = 1 THEN value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageAppUID') AS app_uid,
  (SELECT CASE WHEN n = 1 THEN value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageReplaceAlias') AS replace_alias,
  coalesce((SELECT CASE WHEN n = 1 THEN value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageDoUpdate'), 'x')
    NOT IN ('0', '') AS do_update,
  (SELECT CASE WHEN n = 1 THEN value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageDefaultParentAlias') AS default_position,
  coalesce((SELECT max(n) FROM attr a WHERE a.contentid = c.id), 0) >= 2 AS tv_fault
FROM site_content c

-- Live pages with parent title, app alias and recomputed privacy flags, ranked by parent and menu index.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), app_vals AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageAppUID' GROUP BY ALL
), g AS (
  SELECT id, unnest(grants) AS gr FROM documentgroup_names
), flags AS (
  SELECT dg.document AS id,
    max(CASE WHEN g.gr.realm = 'web' AND g.gr.id > 0 THEN 1 ELSE 0 END) AS w,
    max(CASE WHEN g.gr.realm = 'mgr' AND g.gr.id > 0 THEN 1 ELSE 0 END) AS m
  FROM document_groups dg JOIN g ON g.id = dg.document_group GROUP BY 1
)
SELECT c.id, c.pagetitle,
  (SELECT min(p.pagetitle) FROM site_content p WHERE p.id = c.parent) AS parent_label,
  (SELECT min(a.app_alias) FROM platform_apps a JOIN app_vals v ON v.contentid = c.id AND v.n = 1
    WHERE lower(a.oid) = lower(v.value)) AS app_alias,
  coalesce(f.w, 0) AS privateweb, coalesce(f.m, 0) AS privatemgr,
  row_number() OVER (ORDER BY c.parent ASC NULLS FIRST, c.menuindex ASC NULLS FIRST, c.id) AS position
FROM site_content c LEFT JOIN flags f ON f.id = c.id
WHERE c.deleted = 0

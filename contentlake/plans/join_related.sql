-- Each page with its parent's title, its template's name and its app's alias.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), app_vals AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageAppUID' GROUP BY ALL
)
SELECT c.id,
  (SELECT min(p.pagetitle) FROM site_content p WHERE p.id = c.parent) AS parent_title,
  (SELECT min(t.templatename) FROM site_templates t WHERE t.id = c.template) AS template_name,
  (SELECT min(a.app_alias) FROM platform_apps a JOIN app_vals v ON v.contentid = c.id AND v.n = 1
    WHERE lower(a.oid) = lower(v.value)) AS app_alias
FROM site_content c

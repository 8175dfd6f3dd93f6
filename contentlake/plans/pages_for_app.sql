-- Non-deleted pages owned by each app: the page's single page-app value equals the app's oid.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), app_vals AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageAppUID'
  GROUP BY v.contentid
)
SELECT lower(trim(a.oid)) AS app_oid, a.app_alias, c.id AS page_id, c.alias, c.pagetitle AS title
FROM site_content c
JOIN app_vals v ON v.contentid = c.id AND v.n = 1
JOIN platform_apps a ON lower(trim(v.value)) = lower(trim(a.oid))
WHERE coalesce(c.deleted, 0) = 0

-- Slugs of page titles, prefixed by the lower-cased alias of the page's app when there is one.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), app_vals AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageAppUID'
  GROUP BY v.contentid
), apps AS (
  SELECT lower(trim(oid)) AS k, min(lower(app_alias)) AS app_alias FROM platform_apps GROUP BY 1
), s AS (
  SELECT c.id,
         regexp_replace(regexp_replace(lower(c.pagetitle), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug,
         (SELECT a.app_alias FROM apps a JOIN app_vals v ON v.contentid = c.id AND v.n = 1
           WHERE a.k = lower(trim(v.value))) AS app_alias
  FROM site_content c
  WHERE c.pagetitle IS NOT NULL
)
SELECT id, slug,
       CASE WHEN slug LIKE '%.%' OR slug = '' OR app_alias IS NULL THEN slug
            ELSE app_alias || '.' || slug END AS alias
FROM s

-- Page-app attribute rows with legacy app aliases replaced by app oids.
WITH d AS (SELECT max(id) AS tid FROM site_tmplvars WHERE name = 'PageAppUID')
SELECT v.id, v.contentid, v.value AS old_value,
  coalesce((SELECT min(lower(a.oid)) FROM platform_apps a WHERE lower(a.app_alias) = lower(v.value)), v.value) AS value,
  EXISTS (SELECT 1 FROM platform_apps a WHERE lower(a.app_alias) = lower(v.value)) AS matched
FROM site_tmplvar_contentvalues v WHERE v.tmplvarid = (SELECT tid FROM d)

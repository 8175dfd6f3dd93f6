-- Pages whose single page-app value is not the oid of a system app; pages without one are kept.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), app_vals AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageAppUID'
  GROUP BY v.contentid
), p AS (
  SELECT c.id, (SELECT CASE WHEN v.n = 1 THEN lower(v.value) END FROM app_vals v WHERE v.contentid = c.id) AS app_uid
  FROM site_content c
)
SELECT id, app_uid FROM p
WHERE app_uid IS NULL
   OR app_uid NOT IN (SELECT lower(oid) FROM platform_apps
                      WHERE app_alias IN ('base.Core', 'base.ActionTest', 'base.CmsBridge'))

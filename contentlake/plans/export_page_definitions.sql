-- Pages owned by apps, one for each valid UID, as the fields of their definition files.
WITH attr AS (
  SELECT v.contentid AS id, t.name, CASE WHEN count(*) = 1 THEN max(v.value) END AS value
  FROM site_tmplvar_contentvalues v JOIN (SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name) t ON v.tmplvarid = t.tid
  GROUP BY ALL
), owned AS (
  SELECT lower(trim(a.oid)) AS app_oid, c.*, lower(trim(u.value)) AS uid
  FROM site_content c
  JOIN attr o ON o.id = c.id AND o.name = 'PageAppUID'
  JOIN platform_apps a ON lower(trim(a.oid)) = lower(trim(o.value))
  JOIN attr u ON u.id = c.id AND u.name = 'PageUID'
  WHERE coalesce(c.deleted, 0) = 0
)
SELECT app_oid, uid AS id, alias AS alias_with_namespace, (SELECT p.alias FROM site_content p WHERE p.id = owned.parent) AS menu_parent_page_alias,
       CAST(menuindex AS VARCHAR) AS menu_index, coalesce(hidemenu, 0) <> 1 AS menu_visible, pagetitle AS name, description, introtext AS intro,
       nullif((SELECT r.value FROM attr r WHERE r.id = owned.id AND r.name = 'PageReplaceAlias'), '') AS replaces_page_alias, content AS contents
FROM owned
WHERE regexp_full_match(uid, '0x[0-9a-f]{32}')
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY owned.id) = 1

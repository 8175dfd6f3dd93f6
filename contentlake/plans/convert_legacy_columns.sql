-- Legacy page columns converted: UID text to bytes and back, epochs to timestamps, 50-character names.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), u AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageUID' GROUP BY ALL
), pg AS (
  SELECT c.*, (SELECT CASE WHEN n = 1 AND regexp_full_match(lower(value), '0x[0-9a-f]{32}')
                           THEN lower(trim(value)) END FROM u WHERE u.contentid = c.id) AS uid
  FROM site_content c
)
SELECT id,
  unhex(substr(uid, 3)) AS uid_bytes,
  CASE WHEN uid IS NOT NULL THEN '0x' || lower(hex(unhex(substr(uid, 3)))) END AS uid_hex,
  left(pagetitle, 50) AS name,
  to_timestamp(createdon) AS created_on,
  to_timestamp(editedon) AS modified_on,
  CASE WHEN hidemenu = 1 THEN 0 ELSE 1 END AS menu_visible
FROM pg

-- Per platform user: profile columns, manager flag, credentials, and roles and account ids per realm.
WITH pu AS (
  SELECT *, lower(trim(username)) AS k FROM platform_users
), acc AS (
  SELECT DISTINCT realm, id, username, profile IS NOT NULL AS has_profile, lower(trim(username)) AS k FROM cms_users
), m AS (
  SELECT pu.oid, acc.realm, acc.id, acc.has_profile FROM pu JOIN acc ON acc.k = pu.k
), roles AS (
  SELECT DISTINCT realm, id AS role, name FROM cms_roles
), reached AS (
  SELECT DISTINCT mm.oid, mm.realm, r.name
  FROM (SELECT DISTINCT oid, realm, id FROM m) mm
  JOIN (SELECT DISTINCT realm, role, member FROM role_members) rm ON rm.realm = mm.realm AND rm.member = mm.id
  JOIN roles r ON r.realm = rm.realm AND r.role = rm.role
), creds AS (
  SELECT oid, list_sort(list_distinct(list_filter(list_transform(credentials, lambda c: c.name), lambda x: x IS NOT NULL))) AS names,
         len(list_filter(credentials, lambda c: c.name IS NOT NULL)) AS n
  FROM pu
)
SELECT p.oid, p.username, p.first_name, p.last_name, p.email, p.locale,
  (SELECT CAST(min(CASE WHEN realm = 'mgr' THEN 1 ELSE 0 END) AS INTEGER) FROM m WHERE m.oid = p.oid AND has_profile)
    AS ismanager,
  CAST(c.n AS BIGINT) AS credential_count,
  CASE WHEN len(c.names) > 0 THEN array_to_string(c.names, ', ') END AS credential_names,
  (SELECT string_agg(name, ', ' ORDER BY name) FROM reached r WHERE r.oid = p.oid AND r.realm = 'web') AS web_roles,
  (SELECT string_agg(name, ', ' ORDER BY name) FROM reached r WHERE r.oid = p.oid AND r.realm = 'mgr') AS mgr_roles,
  coalesce((SELECT list_sort(list(DISTINCT id)) FROM m WHERE m.oid = p.oid AND realm = 'web'), []) AS web_ids,
  coalesce((SELECT list_sort(list(DISTINCT id)) FROM m WHERE m.oid = p.oid AND realm = 'mgr'), []) AS mgr_ids
FROM pu p JOIN creds c ON c.oid = p.oid

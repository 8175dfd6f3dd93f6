-- Distinct groups and live pages each platform user reaches.
WITH g AS (SELECT n.id AS gid, u.g.realm AS realm, u.g.role AS role FROM documentgroup_names n, unnest(n.grants) AS u(g)),
ug AS (
  SELECT DISTINCT lower(p.oid) AS oid, g.gid
  FROM platform_users p
  JOIN cms_users u ON lower(trim(u.username)) = lower(trim(p.username))
  JOIN role_members m ON m.realm = u.realm AND m.member = u.id
  JOIN g ON g.realm = m.realm AND g.role = m.role),
up AS (
  SELECT DISTINCT ug.oid, c.id FROM ug JOIN document_groups l ON l.document_group = ug.gid
  JOIN site_content c ON c.id = l.document AND c.deleted = 0)
SELECT lower(p.oid) AS oid,
  (SELECT count(*) FROM ug WHERE ug.oid = lower(p.oid)) AS groups,
  (SELECT count(*) FROM up WHERE up.oid = lower(p.oid)) AS pages
FROM platform_users p

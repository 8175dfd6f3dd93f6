-- Distinct reachable group names per platform user, comma-joined.
WITH g AS (SELECT n.name AS gname, u.g.realm AS realm, u.g.role AS role FROM documentgroup_names n, unnest(n.grants) AS u(g))
SELECT lower(p.oid) AS oid,
  (SELECT string_agg(DISTINCT g.gname, ',' ORDER BY g.gname)
   FROM cms_users u JOIN role_members m ON m.realm = u.realm AND m.member = u.id
   JOIN g ON g.realm = m.realm AND g.role = m.role
   WHERE lower(trim(u.username)) = lower(trim(p.username))) AS groups
FROM platform_users p

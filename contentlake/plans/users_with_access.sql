-- Platform users reaching each document group through a role of either realm.
WITH g AS (SELECT n.id AS gid, u.g.realm AS realm, u.g.role AS role FROM documentgroup_names n, unnest(n.grants) AS u(g)),
reach AS (
  SELECT DISTINCT g.gid, lower(p.oid) AS oid, u.realm
  FROM platform_users p
  JOIN cms_users u ON lower(trim(u.username)) = lower(trim(p.username))
  JOIN role_members m ON m.realm = u.realm AND m.member = u.id
  JOIN g ON g.realm = m.realm AND g.role = m.role)
SELECT gid AS documentgroup_id, oid, list_sort(list(DISTINCT realm)) AS realms FROM reach GROUP BY gid, oid

-- Memberships of existing accounts with role name and the groups the role is granted.
WITH g AS (SELECT n.name AS gname, u.g.realm AS realm, u.g.role AS role FROM documentgroup_names n, unnest(n.grants) AS u(g)),
m AS (SELECT DISTINCT realm, member, role FROM role_members),
a AS (SELECT DISTINCT realm, id, username FROM cms_users)
SELECT m.realm, m.member AS account_id, a.username, m.role AS role_id,
  (SELECT min(name) FROM cms_roles r WHERE r.realm = m.realm AND r.id = m.role) AS role_name,
  (SELECT string_agg(DISTINCT gname, ', ' ORDER BY gname) FROM g WHERE g.realm = m.realm AND g.role = m.role) AS page_groups
FROM m JOIN a ON a.realm = m.realm AND a.id = m.member

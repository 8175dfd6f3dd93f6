-- Per role: distinct member names, their number and the granted group names.
WITH g AS (SELECT n.id AS gid, n.name AS gname, u.g.realm AS realm, u.g.role AS role
           FROM documentgroup_names n, unnest(n.grants) AS u(g)),
mem AS (SELECT DISTINCT m.realm, m.role, u.username FROM role_members m
        JOIN cms_users u ON u.realm = m.realm AND u.id = m.member)
SELECT r.realm, r.id, r.name,
  (SELECT string_agg(DISTINCT username, ', ' ORDER BY username) FROM mem WHERE mem.realm = r.realm AND mem.role = r.id) AS members,
  (SELECT count(DISTINCT username) FROM mem WHERE mem.realm = r.realm AND mem.role = r.id) AS member_count,
  (SELECT string_agg(DISTINCT gname, ', ' ORDER BY gname) FROM g WHERE g.realm = r.realm AND g.role = r.id) AS page_groups
FROM (SELECT DISTINCT realm, id, name FROM cms_roles) r

-- Every grant of an existing role with the page count of the granted group.
WITH g AS (SELECT n.id AS gid, n.name AS gname, u.pos::INT AS grant_pos, n.grants[u.pos] AS g
           FROM documentgroup_names n, unnest(range(1, len(n.grants) + 1)) AS u(pos))
SELECT r.realm, r.id AS role_id, r.name AS role_name, g.gid AS documentgroup_id, g.grant_pos, g.g.id AS grant_id,
  g.gname AS group_name,
  (SELECT count(DISTINCT document) FROM document_groups l WHERE l.document_group = g.gid) AS pages
FROM g JOIN (SELECT DISTINCT realm, id, name FROM cms_roles) r ON r.realm = g.g.realm AND r.id = g.g.role

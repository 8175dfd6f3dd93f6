-- Rows of the page, role and user reports that pass the filters of the job.
WITH g AS (SELECT n.id, u.g.id AS grant_id, u.g.realm AS realm, u.g.role AS role FROM documentgroup_names n, unnest(n.grants) AS u(g)),
pick AS (
  SELECT min(id) AS id FROM (SELECT id FROM g WHERE realm = 'web' AND role IS NOT NULL INTERSECT SELECT id FROM g WHERE realm = 'mgr' AND role IS NOT NULL))
SELECT DISTINCT 'page' AS report, CAST(c.id AS VARCHAR) AS ref FROM site_content c
JOIN document_groups l ON l.document = c.id JOIN g ON g.id = l.document_group AND g.realm = 'web' AND g.grant_id > 0
WHERE c.deleted = 0 AND contains(lower(c.pagetitle), 'ros')
UNION ALL
SELECT DISTINCT 'role', r.realm || ':' || r.id FROM cms_roles r JOIN g ON g.realm = r.realm AND g.role = r.id JOIN pick ON pick.id = g.id
UNION ALL
SELECT DISTINCT 'user', lower(p.oid) FROM platform_users p
JOIN cms_users u ON lower(trim(u.username)) = lower(trim(p.username))
JOIN role_members m ON m.realm = u.realm AND m.member = u.id
JOIN g ON g.realm = m.realm AND g.role = m.role JOIN pick ON pick.id = g.id

-- Document groups that each platform user gained and lost since the earlier snapshot.
WITH g AS (SELECT DISTINCT id, u.g.realm AS realm, u.g.role AS role FROM documentgroup_names, unnest(grants) AS u(g)),
gb AS (SELECT DISTINCT id, u.g.realm AS realm, u.g.role AS role FROM documentgroup_names_before, unnest(grants) AS u(g)),
now AS (
  SELECT DISTINCT lower(p.oid) AS oid, g.id FROM platform_users p
  JOIN cms_users c ON lower(trim(c.username)) = lower(trim(p.username))
  JOIN role_members m ON m.realm = c.realm AND m.member = c.id JOIN g ON g.realm = m.realm AND g.role = m.role),
was AS (
  SELECT DISTINCT lower(p.oid) AS oid, gb.id FROM platform_users_before p
  JOIN role_members_before m ON lower(trim(m.username)) = lower(trim(p.username))
  JOIN gb ON gb.realm = m.realm AND gb.role = m.role),
moved AS (
  SELECT oid, id, true AS new FROM (FROM now EXCEPT FROM was)
  UNION ALL SELECT oid, id, false FROM (FROM was EXCEPT FROM now))
SELECT oid, coalesce(list(id ORDER BY id) FILTER (new), []) AS gained, coalesce(list(id ORDER BY id) FILTER (NOT new), []) AS lost
FROM moved GROUP BY oid

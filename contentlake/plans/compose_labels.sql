-- Platform users' full names and 'role username' labels of memberships with a known role and account.
SELECT 'user' AS kind, oid AS ref, trim(concat_ws(' ', first_name, last_name), ' ') AS label
FROM platform_users
UNION ALL
SELECT 'link', CAST(m.id AS VARCHAR), trim(concat_ws(' ', r.name, a.username), ' ')
FROM role_members m
JOIN (SELECT realm, id, min(name) AS name FROM cms_roles GROUP BY ALL) r ON r.realm = m.realm AND r.id = m.role
JOIN (SELECT realm, id, min(username) AS username FROM cms_users GROUP BY ALL) a
  ON a.realm = m.realm AND a.id = m.member

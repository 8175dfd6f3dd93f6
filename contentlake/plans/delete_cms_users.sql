-- Accounts left after deleting those of platform users without a locale: web ones first, else managers.
WITH sel AS (
  SELECT DISTINCT lower(trim(username)) AS k FROM platform_users
  WHERE locale IS NULL AND username IS NOT NULL AND trim(username) <> ''
), doomed AS (
  SELECT s.k, CASE WHEN bool_or(u.realm = 'web') THEN 'web' ELSE 'mgr' END AS realm
  FROM sel s JOIN cms_users u ON lower(trim(u.username)) = s.k GROUP BY s.k
)
SELECT u.realm, u.id, u.username FROM cms_users u
WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.k = lower(trim(u.username)) AND d.realm = u.realm)

-- Users and accounts after both stores agree, name by name.
WITH users AS (
  SELECT oid, lower(trim(username)) AS k, first_name, last_name, email FROM platform_users
), accounts AS (
  SELECT DISTINCT ON (realm, id) realm, id, lower(trim(username)) AS k, profile.fullname AS fullname, profile.email AS email FROM cms_users
), sources AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY realm, id) AS n, trim(coalesce(fullname, ''), ' ') AS f
  FROM accounts WHERE k <> '' AND k NOT IN (SELECT k FROM users WHERE k IS NOT NULL)
), everyone AS (
  SELECT oid, k, trim(concat_ws(' ', first_name, last_name), ' ') AS fullname, email FROM users
  UNION ALL
  SELECT '', k, CASE WHEN f LIKE '% %' THEN trim(concat(regexp_extract(f, '^(.*) [^ ]*$', 1), ' ', regexp_extract(f, '[^ ]*$')), ' ') ELSE f END, email
  FROM sources WHERE n = 1
), acting AS (SELECT DISTINCT ON (k) * FROM everyone WHERE k <> '' ORDER BY k, oid)
SELECT 'platform' AS store, k AS username, fullname, email FROM everyone
UNION ALL
SELECT a.realm, a.k, CASE WHEN u.k IS NULL THEN a.fullname ELSE u.fullname END, coalesce(nullif(u.email, ''), a.email)
FROM accounts a LEFT JOIN acting u ON u.k = a.k
WHERE a.realm = 'mgr' OR a.k IS NULL OR a.k = '' OR a.k NOT IN (SELECT k FROM accounts WHERE realm = 'mgr' AND k IS NOT NULL)
UNION ALL
SELECT 'web', k, fullname, coalesce(nullif(email, ''), k || '@example.invalid') FROM acting WHERE k NOT IN (SELECT k FROM accounts WHERE k IS NOT NULL)

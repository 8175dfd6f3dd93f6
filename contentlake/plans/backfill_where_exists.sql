-- NULL platform locales set to en_US where the username also names a CMS account.
WITH names AS (SELECT DISTINCT lower(trim(username)) AS k FROM cms_users WHERE username IS NOT NULL)
SELECT oid,
  CASE WHEN locale IS NULL AND lower(trim(username)) IN (SELECT k FROM names) THEN 'en_US' ELSE locale END AS locale,
  coalesce(locale IS NULL AND lower(trim(username)) IN (SELECT k FROM names), false) AS filled
FROM platform_users

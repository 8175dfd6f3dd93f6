-- Per name: users and accounts that have it, and whether their full names and emails differ.
WITH p AS (
  SELECT lower(trim(username)) AS k, trim(first_name || ' ' || last_name) AS f, lower(trim(email)) AS e FROM platform_users
), c AS (
  SELECT lower(trim(username)) AS k, realm, trim(profile.fullname) AS f, lower(trim(profile.email)) AS e FROM cms_users
), names AS (SELECT k FROM p WHERE k <> '' UNION SELECT k FROM c WHERE k <> ''),
pa AS (SELECT k, count(*) AS n, list_sort(coalesce(list(DISTINCT f) FILTER (f <> ''), [])) AS f, list_sort(coalesce(list(DISTINCT e) FILTER (e <> ''), [])) AS e FROM p GROUP BY k),
ca AS (SELECT k, count(*) FILTER (realm = 'web') AS w, count(*) FILTER (realm = 'mgr') AS m,
  list_sort(coalesce(list(DISTINCT f) FILTER (f <> ''), [])) AS f, list_sort(coalesce(list(DISTINCT e) FILTER (e <> ''), [])) AS e FROM c GROUP BY k)
SELECT names.k AS username, coalesce(pa.n, 0) AS platform_count, coalesce(ca.w, 0) AS web_count, coalesce(ca.m, 0) AS mgr_count,
  pa.f <> ca.f AS fullname_differs, pa.e <> ca.e AS email_differs
FROM names LEFT JOIN pa ON pa.k = names.k LEFT JOIN ca ON ca.k = names.k

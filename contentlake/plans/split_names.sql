-- Full names of accounts with a profile, split at the last space and at the first space.
WITH u AS (
  SELECT realm, id, coalesce(trim(profile.fullname, ' '), '') AS f FROM cms_users WHERE profile IS NOT NULL
)
SELECT realm, id,
  CASE WHEN strpos(f, ' ') > 0 THEN left(f, length(f) - strpos(reverse(f), ' ')) ELSE '' END AS first_last,
  CASE WHEN strpos(f, ' ') > 0 THEN right(f, strpos(reverse(f), ' ') - 1) ELSE f END AS last_last,
  CASE WHEN strpos(f, ' ') > 0 THEN left(f, strpos(f, ' ') - 1) ELSE '' END AS first_first,
  CASE WHEN strpos(f, ' ') > 0 THEN substr(f, strpos(f, ' ') + 1) ELSE f END AS last_first
FROM u

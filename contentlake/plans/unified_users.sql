-- Accounts of both realms with a profile.
SELECT realm, id, username, profile.fullname AS fullname, profile.email AS email,
  CASE WHEN realm = 'mgr' THEN 1 ELSE 0 END AS ismanager,
  CASE WHEN realm = 'mgr' THEN id END AS manager_id,
  CASE WHEN realm = 'web' THEN id END AS webuser_id
FROM cms_users WHERE profile IS NOT NULL

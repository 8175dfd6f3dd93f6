-- Minimum manager flag over the accounts holding each platform user's name.
SELECT p.oid, (SELECT min(CASE WHEN u.realm = 'mgr' THEN 1 ELSE 0 END) FROM cms_users u
               WHERE lower(trim(u.username)) = lower(trim(p.username)))::INT AS ismanager
FROM platform_users p

-- Creator and editor manager ids as platform user oids.
SELECT c.id,
  coalesce((SELECT min(lower(p.oid)) FROM cms_users u JOIN platform_users p ON lower(trim(p.username)) = lower(trim(u.username))
            WHERE u.realm = 'mgr' AND u.id = c.createdby), '0x00000000000000000000000000000000') AS created_by_user_oid,
  coalesce((SELECT min(lower(p.oid)) FROM cms_users u JOIN platform_users p ON lower(trim(p.username)) = lower(trim(u.username))
            WHERE u.realm = 'mgr' AND u.id = c.editedby), '0x00000000000000000000000000000000') AS modified_by_user_oid
FROM site_content c

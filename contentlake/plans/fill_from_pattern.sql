-- Platform emails, with NULL or empty ones filled from the first-last-username pattern.
SELECT oid,
  CASE WHEN email IS NULL OR email = '' THEN
    replace(replace(replace('[#firstname#].[#lastname#]+[#username#]@example.invalid',
      '[#username#]', coalesce(username, '')), '[#firstname#]', coalesce(first_name, '')),
      '[#lastname#]', coalesce(last_name, ''))
  ELSE email END AS email,
  (email IS NULL OR email = '') AS filled
FROM platform_users

-- Accounts read as save requests, flagged when the requested name is taken in the other realm.
WITH r AS (
  SELECT realm, id,
    CASE WHEN trim(username, ' ') IS NULL OR trim(username, ' ') = '' THEN 'New User'
         ELSE trim(username, ' ') END AS requested_name
  FROM cms_users
)
SELECT realm, id, requested_name,
  EXISTS (SELECT 1 FROM r o WHERE o.realm <> r.realm AND lower(o.requested_name) = lower(r.requested_name)) AS conflict
FROM r

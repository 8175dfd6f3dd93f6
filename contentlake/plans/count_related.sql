-- Memberships and distinct members per role.
SELECT r.realm, r.id,
  (SELECT count(member) FROM role_members m WHERE m.realm = r.realm AND m.role = r.id) AS memberships,
  (SELECT count(DISTINCT member) FROM role_members m WHERE m.realm = r.realm AND m.role = r.id) AS distinct_members
FROM (SELECT DISTINCT realm, id FROM cms_roles) r

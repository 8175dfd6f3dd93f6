-- Recomputed group flags from grants with a role, and staleness of the stored flags.
WITH f AS (
  SELECT id, name, private_webgroup AS sw, private_memgroup AS sm,
    CASE WHEN len(list_filter(grants, lambda g: g.realm = 'web' AND g.role IS NOT NULL)) > 0 THEN 1 ELSE 0 END AS w,
    CASE WHEN len(list_filter(grants, lambda g: g.realm = 'mgr' AND g.role IS NOT NULL)) > 0 THEN 1 ELSE 0 END AS m
  FROM documentgroup_names)
SELECT id, name, w AS private_webgroup, m AS private_memgroup,
  (w IS DISTINCT FROM sw) OR (m IS DISTINCT FROM sm) AS stale
FROM f

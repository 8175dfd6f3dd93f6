-- Pages whose stored privacy flag in a realm differs from the grants, with the granting groups.
WITH g AS (
  SELECT id, unnest(grants) AS gr FROM documentgroup_names
), live AS (
  SELECT DISTINCT id AS document_group, gr.realm AS realm FROM g WHERE gr.id > 0 AND gr.realm IN ('web', 'mgr')
), per AS (
  SELECT l.document AS id, v.realm, list_sort(list(DISTINCT l.document_group)) AS granting_groups
  FROM document_groups l JOIN live v ON v.document_group = l.document_group
  WHERE l.document IN (SELECT id FROM site_content)
  GROUP BY ALL
), stored AS (
  SELECT id, 'web' AS realm, privateweb AS stored FROM site_content
  UNION ALL SELECT id, 'mgr', privatemgr FROM site_content
)
SELECT s.id, s.realm, s.stored, CASE WHEN p.id IS NOT NULL THEN 1 ELSE 0 END AS recomputed,
       coalesce(p.granting_groups, []) AS granting_groups
FROM stored s LEFT JOIN per p ON p.id = s.id AND p.realm = s.realm
WHERE s.stored IS DISTINCT FROM (CASE WHEN p.id IS NOT NULL THEN 1 ELSE 0 END)

-- Pages below a missing parent or a deleted page, with the culprit and their subtree size.
WITH RECURSIVE w(id, cur, path, status) AS (
  SELECT id, id, [id], CAST(NULL AS VARCHAR) FROM site_content
  UNION ALL
  SELECT w.id,
    CASE WHEN c.parent IS NULL OR c.parent = 0 OR p.id IS NULL OR list_contains(w.path, c.parent) THEN w.cur
         ELSE c.parent END,
    CASE WHEN c.parent IS NULL OR c.parent = 0 OR p.id IS NULL OR list_contains(w.path, c.parent) THEN w.path
         ELSE list_append(w.path, c.parent) END,
    CASE WHEN c.parent IS NULL OR c.parent = 0 THEN 'ok' WHEN p.id IS NULL THEN 'orphan'
         WHEN list_contains(w.path, c.parent) THEN 'cycle' END
  FROM w JOIN site_content c ON c.id = w.cur LEFT JOIN site_content p ON p.id = c.parent
  WHERE w.status IS NULL
), done AS (
  SELECT id, list_reverse(path) AS path, status FROM w WHERE status IS NOT NULL AND status <> 'cycle'
), anc AS (
  SELECT d.id, d.path[i] AS anc, i AS pos FROM done d, range(1, len(d.path)) AS r(i)
), nearest AS (
  SELECT a.id, arg_max(a.anc, a.pos) AS deleted_ancestor
  FROM anc a JOIN site_content c ON c.id = a.anc AND c.deleted = 1 GROUP BY a.id
), sizes AS (
  SELECT a.anc AS id, count(*) AS n FROM anc a GROUP BY a.anc
)
SELECT d.id, CASE WHEN d.status = 'orphan' THEN 'missing_parent' ELSE 'deleted_ancestor' END AS reason,
  CASE WHEN d.status = 'orphan' THEN (SELECT c.parent FROM site_content c WHERE c.id = d.path[1]) END AS missing_parent,
  n.deleted_ancestor,
  coalesce((SELECT s.n FROM sizes s WHERE s.id = d.id), 0) AS descendants
FROM done d LEFT JOIN nearest n ON n.id = d.id
WHERE d.status = 'orphan' OR n.deleted_ancestor IS NOT NULL

-- Ancestor path from the topmost ancestor down to every page, with orphan and cycle status.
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
)
SELECT id,
  CASE WHEN status <> 'cycle' THEN list_reverse(path) END AS path,
  CASE WHEN status <> 'cycle' THEN CAST(len(path) - 1 AS INTEGER) END AS depth,
  status
FROM w WHERE status IS NOT NULL

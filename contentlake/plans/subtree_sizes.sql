-- Descendants, live descendants and depth below every page; pages on or below a parent cycle get NULLs.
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
  SELECT w.id, w.path, w.status, c.published = 1 AND c.deleted = 0 AS live
  FROM w JOIN site_content c ON c.id = w.id WHERE w.status IS NOT NULL
), anc AS (
  SELECT d.live, d.path[i + 1] AS ancestor, i AS below
  FROM done d, range(1, len(d.path)) AS r(i)
  WHERE d.status <> 'cycle'
), per AS (
  SELECT ancestor, count(*) AS n, count(*) FILTER (WHERE live) AS nl, max(below) AS md FROM anc GROUP BY ancestor
)
SELECT d.id,
  CASE WHEN d.status <> 'cycle' THEN coalesce(per.n, 0) END AS descendants,
  CASE WHEN d.status <> 'cycle' THEN coalesce(per.nl, 0) END AS live_descendants,
  CASE WHEN d.status <> 'cycle' THEN CAST(coalesce(per.md, 0) AS INTEGER) END AS max_depth
FROM done d LEFT JOIN per ON per.ancestor = d.id

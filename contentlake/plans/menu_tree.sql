-- Shown menu entries below each shown root page to depth 4, with sibling positions and the path of positions.
WITH RECURSIVE shown AS (
  SELECT id, parent,
         row_number() OVER (PARTITION BY parent ORDER BY menuindex ASC NULLS FIRST, id) AS position
  FROM site_content
  WHERE published = 1 AND deleted = 0 AND NOT coalesce(hidemenu = 1, false) AND parent IS NOT NULL
), t(root_id, page_id, parent_id, depth, position, sort_path) AS (
  SELECT s.parent, s.id, s.parent, 1, s.position, [s.position]
  FROM shown s WHERE s.parent IN (SELECT id FROM shown WHERE parent = 0)
  UNION ALL
  SELECT t.root_id, s.id, t.page_id, t.depth + 1, s.position, list_append(t.sort_path, s.position)
  FROM t JOIN shown s ON s.parent = t.page_id WHERE t.depth < 4
)
SELECT root_id, page_id, parent_id, CAST(depth AS INTEGER) AS depth, CAST(position AS INTEGER) AS position,
       CAST(sort_path AS INTEGER[]) AS sort_path
FROM t

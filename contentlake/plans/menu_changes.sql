-- Menu entries of both snapshots, walked down from the roots, and how they differ.
WITH RECURSIVE shown AS (
  SELECT 'now' AS snap, id, parent, menuindex FROM site_content WHERE published = 1 AND deleted = 0 AND coalesce(hidemenu, 0) <> 1
  UNION ALL
  SELECT 'before', id, parent, menuindex FROM site_content_before WHERE published = 1 AND deleted = 0 AND coalesce(hidemenu, 0) <> 1
), menu(snap, root_id, page_id, parent, menuindex) AS (
  SELECT r.snap, r.id, s.id, s.parent, s.menuindex FROM shown r JOIN shown s ON s.snap = r.snap AND s.parent = r.id WHERE r.parent = 0
  UNION ALL
  SELECT m.snap, m.root_id, s.id, s.parent, s.menuindex FROM menu m JOIN shown s ON s.snap = m.snap AND s.parent = m.page_id
), paired AS (
  SELECT coalesce(a.root_id, b.root_id) AS root_id, coalesce(a.page_id, b.page_id) AS page_id,
         b.parent AS parent_before, a.parent AS parent_after, b.menuindex AS index_before, a.menuindex AS index_after
  FROM (SELECT * FROM menu WHERE snap = 'now') a
  FULL JOIN (SELECT * FROM menu WHERE snap = 'before') b ON a.root_id = b.root_id AND a.page_id = b.page_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY root_id, parent_before, parent_after ORDER BY index_before NULLS FIRST, page_id) AS rank_before,
         row_number() OVER (PARTITION BY root_id, parent_before, parent_after ORDER BY index_after NULLS FIRST, page_id) AS rank_after
  FROM paired
)
SELECT root_id, page_id,
       CASE WHEN parent_before IS NULL THEN 'added' WHEN parent_after IS NULL THEN 'removed' ELSE 'moved' END AS change,
       parent_before, parent_after
FROM ranked
WHERE parent_before IS NULL OR parent_after IS NULL OR parent_before <> parent_after OR rank_before <> rank_after

-- Positions 101 to 150 of the pages ordered by parent, menu index (NULLs first) and id.
SELECT id, position FROM (
  SELECT id, row_number() OVER (ORDER BY parent ASC NULLS FIRST, menuindex ASC NULLS FIRST, id) AS position
  FROM site_content)
WHERE position > 100 AND position <= 150

-- Pages ranked by parent, menu index and id.
SELECT id, row_number() OVER (ORDER BY parent ASC NULLS FIRST, menuindex ASC NULLS FIRST, id) AS position FROM site_content

-- Template tags neutralised in one pass, with the number of replacements.
WITH a AS (SELECT id, content AS c0, replace(content, '[[', '[ [') AS c1 FROM site_content),
b AS (SELECT id, c0, c1, replace(c1, '[!', '[ !') AS c2 FROM a),
c AS (SELECT id, c0, c1, c2, replace(c2, '{{', '{ {') AS c3 FROM b)
SELECT id, c3 AS content,
  coalesce(((length(c0) - length(replace(c0, '[[', ''))) // 2
   + (length(c1) - length(replace(c1, '[!', ''))) // 2
   + (length(c2) - length(replace(c2, '{{', ''))) // 2), 0)::BIGINT AS escapes
FROM c

-- Structured, plain or empty page bodies and what is rendered.
WITH x AS (SELECT id, content, trim(content, E' \t\r\n') AS t FROM site_content)
SELECT id,
  CASE WHEN content IS NULL OR t = '' THEN 'empty' WHEN starts_with(t, '{') THEN 'structured' ELSE 'plain' END AS kind,
  CASE WHEN content IS NULL OR t = '' THEN NULL WHEN starts_with(t, '{') THEN t ELSE content END AS body
FROM x

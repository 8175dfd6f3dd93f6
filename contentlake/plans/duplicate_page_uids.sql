-- UIDs held by two or more pages, with the pages ascending and the lowest id as winner.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), u AS (
  SELECT DISTINCT v.contentid AS page, lower(trim(v.value)) AS uid
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageUID' AND regexp_full_match(lower(trim(v.value)), '0x[0-9a-f]{32}')
    AND v.contentid IN (SELECT id FROM site_content)
)
SELECT uid, list_sort(list(page)) AS pages, min(page) AS winner
FROM u GROUP BY uid HAVING count(*) >= 2

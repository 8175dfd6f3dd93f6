-- Page ids with whether one of the five page attributes is stored more than once.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), attr AS (
  SELECT v.contentid, d.name, count(*) AS n
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name IN ('PageUID', 'PageAppUID', 'PageReplaceAlias', 'PageDoUpdate', 'PageDefaultParentAlias')
  GROUP BY ALL
)
SELECT c.id, coalesce((SELECT max(n) FROM attr a WHERE a.contentid = c.id), 0) >= 2 AS tv_fault
FROM site_content c

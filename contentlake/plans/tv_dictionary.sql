-- Attribute names with their winning id and value counts under that id.
WITH d AS (SELECT name, max(id) AS tmplvar_id, count(*) - 1 AS shadowed_ids FROM site_tmplvars GROUP BY name),
pp AS (SELECT tmplvarid, contentid, count(*) AS n FROM site_tmplvar_contentvalues GROUP BY ALL)
SELECT d.name, d.tmplvar_id, d.shadowed_ids,
  coalesce((SELECT sum(n) FROM pp WHERE pp.tmplvarid = d.tmplvar_id), 0)::BIGINT AS value_rows,
  (SELECT count(*) FROM pp WHERE pp.tmplvarid = d.tmplvar_id) AS pages,
  (SELECT count(*) FROM pp WHERE pp.tmplvarid = d.tmplvar_id AND n >= 2) AS repeated_pages
FROM d

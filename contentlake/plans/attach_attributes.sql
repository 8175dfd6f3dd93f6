-- Every attribute of every page as a map; names stored more than once are listed instead.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), per AS (
  SELECT v.contentid, d.name, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid GROUP BY ALL
)
SELECT c.id,
  coalesce((SELECT map_from_entries(list(struct_pack(k := p.name, v := p.value)))
            FROM per p WHERE p.contentid = c.id AND p.n = 1), MAP {}) AS attributes,
  coalesce((SELECT list_sort(list(p.name)) FROM per p WHERE p.contentid = c.id AND p.n >= 2), []) AS repeated_names
FROM site_content c

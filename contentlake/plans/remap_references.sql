-- Parent id, replaced alias and default-parent alias of each page resolved to the target page's UID.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), attr AS (
  SELECT v.contentid, d.name, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name IN ('PageUID', 'PageReplaceAlias', 'PageDefaultParentAlias')
  GROUP BY ALL
), pg AS (
  SELECT c.id, c.parent, c.alias,
    (SELECT CASE WHEN a.n = 1 AND regexp_full_match(lower(trim(a.value)), '0x[0-9a-f]{32}') THEN lower(trim(a.value)) END
       FROM attr a WHERE a.contentid = c.id AND a.name = 'PageUID') AS uid,
    (SELECT CASE WHEN a.n = 1 THEN a.value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageReplaceAlias') AS ra,
    (SELECT CASE WHEN a.n = 1 THEN a.value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageDefaultParentAlias') AS dp
  FROM site_content c
)
SELECT p.id,
  (SELECT q.uid FROM pg q WHERE q.id = p.parent AND p.parent > 0) AS parent_uid,
  (SELECT CASE WHEN count(*) = 1 THEN max(q.uid) END FROM pg q
    WHERE lower(trim(q.alias)) = lower(trim(p.ra)) AND lower(trim(q.alias)) <> '') AS replace_uid,
  (SELECT q.uid FROM pg q WHERE lower(trim(q.alias)) = lower(trim(split_part(p.dp, ':', 1)))
     AND lower(trim(q.alias)) <> '' ORDER BY q.id LIMIT 1) AS default_parent_uid
FROM pg p

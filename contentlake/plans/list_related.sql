-- Child aliases per page, sorted, repeats kept.
SELECT c.id,
  (SELECT CASE WHEN count(k.alias) > 0 THEN list_sort(list(k.alias) FILTER (WHERE k.alias IS NOT NULL)) END
   FROM site_content k WHERE k.parent = c.id) AS children,
  (SELECT count(*) FROM site_content k WHERE k.parent = c.id) AS child_count
FROM site_content c

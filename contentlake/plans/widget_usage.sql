-- Widgets per page and object: each widget takes the object of the nearest JSON object that has one.
WITH RECURSIVE pages AS (
  SELECT id AS page_id, trim(content, e' \t\r\n') AS body FROM site_content WHERE trim(content, e' \t\r\n') LIKE '{%}' AND json_valid(content)
), nodes AS MATERIALIZED (
  SELECT p.page_id, t.id, t.parent, t.type,
         CASE WHEN t.type = 'OBJECT' AND json_type(t.value, '$.object_alias') = 'VARCHAR' THEN nullif(t.value ->> '$.object_alias', '') END AS own,
         CASE WHEN t.type = 'OBJECT' AND json_type(t.value, '$.widget_type') = 'VARCHAR' THEN nullif(t.value ->> '$.widget_type', '') END AS widget_type
  FROM pages p, json_tree(p.body) t WHERE t.type IN ('OBJECT', 'ARRAY')
), down AS (
  SELECT page_id, id, coalesce(own, '') AS object_alias, widget_type FROM nodes WHERE parent IS NULL
  UNION ALL
  SELECT n.page_id, n.id, coalesce(n.own, d.object_alias), n.widget_type FROM down d JOIN nodes n ON n.page_id = d.page_id AND n.parent = d.id
)
SELECT page_id, object_alias, widget_type, count(*) AS widgets FROM down WHERE widget_type IS NOT NULL GROUP BY ALL

-- Per UTC day, entity and operation: events, invalid, late and distinct valid subjects.
WITH i AS (
  WITH d AS (
    SELECT DISTINCT * FROM change_events
  ), p AS (
    SELECT *,
      coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS obj
    FROM d
  ), v AS (
    SELECT *,
      obj AND CASE entity
        WHEN 'cms_user' THEN json_extract_string(CASE WHEN obj THEN payload END, '$.username') IS NOT NULL
        WHEN 'platform_user' THEN json_extract_string(CASE WHEN obj THEN payload END, '$.username') IS NOT NULL
                              AND json_extract_string(CASE WHEN obj THEN payload END, '$.oid') IS NOT NULL
        WHEN 'grant' THEN json_extract_string(CASE WHEN obj THEN payload END, '$.id') IS NOT NULL
                      AND json_extract_string(CASE WHEN obj THEN payload END, '$.documentgroup') IS NOT NULL
        WHEN 'page' THEN json_extract_string(CASE WHEN obj THEN payload END, '$.page_id') IS NOT NULL
        ELSE false END AS ok
    FROM p
  )
  SELECT seq, entity, op, occurred_at,
    ok AS valid,
    CASE WHEN NOT obj THEN 'unparsable' WHEN NOT ok THEN 'missing_field' END AS reason,
    coalesce(occurred_at < max(occurred_at) OVER (PARTITION BY entity ORDER BY seq
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late,
    CASE WHEN ok THEN CASE WHEN entity IN ('cms_user', 'platform_user')
                           THEN lower(trim(json_extract_string(CASE WHEN obj THEN payload END, '$.username')))
                           ELSE entity_key END END AS subject
  FROM v
)
SELECT CAST(occurred_at AS DATE) AS day, entity, op, count(*) AS events,
  count(*) FILTER (WHERE NOT valid) AS invalid, count(*) FILTER (WHERE late) AS late,
  count(DISTINCT CASE WHEN valid THEN subject END) AS subjects
FROM i GROUP BY ALL

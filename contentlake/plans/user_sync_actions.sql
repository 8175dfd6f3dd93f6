-- The action the CMS-to-platform sync takes for each valid account event.
WITH d AS (
  SELECT DISTINCT * FROM change_events WHERE entity = 'cms_user'
), p AS (
  SELECT seq, op, CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
                       THEN payload END AS j
  FROM d
), ev AS (
  SELECT seq, op, json_extract_string(j, '$.username') AS username,
         json_extract_string(j, '$.old_username') AS old_username
  FROM p WHERE j IS NOT NULL AND json_extract_string(j, '$.username') IS NOT NULL
), e2 AS (
  SELECT *, lower(trim(username)) AS k,
    CASE WHEN op = 'save' AND old_username IS NOT NULL AND trim(old_username) <> ''
              AND lower(trim(old_username)) <> lower(trim(username)) THEN lower(trim(old_username)) END AS o
  FROM ev
), prim AS (
  SELECT DISTINCT lower(trim(username)) AS k FROM platform_users WHERE username IS NOT NULL
), touch AS (
  SELECT k, seq, op = 'save' AS after FROM e2
  UNION ALL SELECT o, seq, false FROM e2 WHERE o IS NOT NULL
), st AS (
  SELECT k, seq, coalesce(lag(after) OVER (PARTITION BY k ORDER BY seq), k IN (SELECT k FROM prim)) AS before
  FROM touch
)
SELECT e.seq, e.op, trim(e.username, ' ') AS username, e.old_username,
  CASE WHEN e.op = 'delete' THEN CASE WHEN sk.before THEN 'delete' ELSE 'ignored' END
       WHEN sk.before AND coalesce(so.before, false) THEN 'merge'
       WHEN sk.before THEN 'update'
       WHEN coalesce(so.before, false) THEN 'rename'
       ELSE 'create' END AS action
FROM e2 e JOIN st sk ON sk.k = e.k AND sk.seq = e.seq
LEFT JOIN st so ON so.k = e.o AND so.seq = e.seq

-- Per app: its non-deleted pages, how many are replaced, and forks and cycles among their chains.
WITH RECURSIVE dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), ra AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageReplaceAlias' GROUP BY ALL
), pg AS (
  SELECT c.id, lower(trim(c.alias)) AS k,
         (SELECT lower(trim(value)) FROM ra WHERE ra.contentid = c.id AND ra.n = 1) AS rk
  FROM site_content c
), rep AS (
  SELECT a.id AS src, count(*) AS n, min(b.id) AS dst
  FROM pg a JOIN pg b ON b.rk = a.k AND b.rk <> '' GROUP BY a.id
), w(id, cur, seen, hops, status) AS (
  SELECT id, id, [id], 0, CAST(NULL AS VARCHAR) FROM pg
  UNION ALL
  SELECT w.id,
    CASE WHEN r.n = 1 AND NOT list_contains(w.seen, r.dst) THEN r.dst ELSE w.cur END,
    CASE WHEN r.n = 1 AND NOT list_contains(w.seen, r.dst) THEN list_append(w.seen, r.dst) ELSE w.seen END,
    CASE WHEN r.n = 1 AND NOT list_contains(w.seen, r.dst) THEN w.hops + 1 ELSE w.hops END,
    CASE WHEN r.n IS NULL THEN 'ok' WHEN r.n > 1 THEN 'ambiguous' WHEN list_contains(w.seen, r.dst) THEN 'cycle' END
  FROM w LEFT JOIN rep r ON r.src = w.cur
  WHERE w.status IS NULL
), chains AS (
  SELECT id AS page_id, hops, status FROM w WHERE status IS NOT NULL
), app_vals AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageAppUID' GROUP BY ALL
), owned AS (
  SELECT lower(trim(a.oid)) AS app_oid, c.id AS page_id
  FROM site_content c JOIN app_vals v ON v.contentid = c.id AND v.n = 1
  JOIN platform_apps a ON lower(trim(v.value)) = lower(trim(a.oid))
  WHERE coalesce(c.deleted, 0) = 0
), per AS (
  SELECT o.app_oid, count(*) AS pages,
    count(*) FILTER (WHERE ch.status = 'ok' AND ch.hops > 0) AS replaced,
    count(*) FILTER (WHERE ch.status = 'ambiguous') AS ambiguous,
    count(*) FILTER (WHERE ch.status = 'cycle') AS cycles
  FROM owned o LEFT JOIN chains ch ON ch.page_id = o.page_id GROUP BY o.app_oid
)
SELECT lower(trim(a.oid)) AS app_oid, a.app_alias, coalesce(p.pages, 0) AS pages, coalesce(p.replaced, 0) AS replaced,
       coalesce(p.ambiguous, 0) AS ambiguous, coalesce(p.cycles, 0) AS cycles
FROM platform_apps a LEFT JOIN per p ON p.app_oid = lower(trim(a.oid))

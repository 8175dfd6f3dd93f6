-- Per layout template: its target template UID, its live pages and the apps owning them.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), app_vals AS (
  SELECT v.contentid, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name = 'PageAppUID' GROUP BY ALL
), live AS (
  SELECT c.id, c.template, (SELECT value FROM app_vals v WHERE v.contentid = c.id AND v.n = 1) AS app_uid
  FROM site_content c WHERE c.published = 1 AND c.deleted = 0
), apps AS (
  SELECT lower(trim(oid)) AS k, min(app_alias) AS app_alias FROM platform_apps GROUP BY 1
), owned AS (
  SELECT l.template, string_agg(DISTINCT a.app_alias, ', ' ORDER BY a.app_alias) AS apps
  FROM live l JOIN apps a ON a.k = lower(trim(l.app_uid)) GROUP BY l.template
)
SELECT t.id, t.templatename,
  CASE WHEN lower(t.content) LIKE '%desk.shell.html%' THEN '0x11aa0000000000000000000000000001'
       WHEN lower(t.content) LIKE '%desk.shell.mobile.html%' THEN '0x11aa0000000000000000000000000002'
       WHEN lower(t.content) LIKE '%grid.classic.html%' THEN '0x11aa0000000000000000000000000003'
       WHEN lower(t.content) LIKE '%admin.panel.html%' THEN '0x11aa0000000000000000000000000004'
       WHEN lower(t.content) LIKE '%droid.touch.html%' THEN '0x11aa0000000000000000000000000005'
       WHEN lower(t.content) LIKE '%embed.frame.html%' THEN '0x11aa0000000000000000000000000006' END AS template_oid,
  (SELECT count(*) FROM live l WHERE l.template = t.id) AS live_pages,
  (SELECT o.apps FROM owned o WHERE o.template = t.id) AS apps
FROM site_templates t

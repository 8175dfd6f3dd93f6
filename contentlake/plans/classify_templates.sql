-- Target template per layout by the first marker in its body.
SELECT t.id, t.templatename,
  CASE WHEN lower(t.content) LIKE '%desk.shell.html%' THEN '0x11aa0000000000000000000000000001'
       WHEN lower(t.content) LIKE '%desk.shell.mobile.html%' THEN '0x11aa0000000000000000000000000002'
       WHEN lower(t.content) LIKE '%grid.classic.html%' THEN '0x11aa0000000000000000000000000003'
       WHEN lower(t.content) LIKE '%admin.panel.html%' THEN '0x11aa0000000000000000000000000004'
       WHEN lower(t.content) LIKE '%droid.touch.html%' THEN '0x11aa0000000000000000000000000005'
       WHEN lower(t.content) LIKE '%embed.frame.html%' THEN '0x11aa0000000000000000000000000006' END AS template_oid,
  (SELECT count(*) FROM site_content c WHERE c.template = t.id) AS pages
FROM site_templates t

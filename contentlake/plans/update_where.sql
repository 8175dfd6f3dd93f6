-- Unpublished top-level pages published and shown in menus; other pages unchanged.
SELECT id,
  CASE WHEN parent = 0 AND published = 0 THEN 1 ELSE published END AS published,
  CASE WHEN parent = 0 AND published = 0 THEN 0 ELSE hidemenu END AS hidemenu,
  coalesce(parent = 0 AND published = 0, false) AS updated
FROM site_content

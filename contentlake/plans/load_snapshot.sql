-- Per table: rows, rows with a NULL key, rows whose key repeats, and rows whose main reference dangles.
WITH
k_sc AS (SELECT count(*) AS n FROM site_content GROUP BY id HAVING count(*) > 1),
k_tv AS (SELECT count(*) AS n FROM site_tmplvars GROUP BY id HAVING count(*) > 1),
k_cv AS (SELECT count(*) AS n FROM site_tmplvar_contentvalues GROUP BY id HAVING count(*) > 1),
k_st AS (SELECT count(*) AS n FROM site_templates GROUP BY id HAVING count(*) > 1),
k_pa AS (SELECT count(*) AS n FROM platform_apps WHERE oid IS NOT NULL GROUP BY oid HAVING count(*) > 1),
k_cr AS (SELECT count(*) AS n FROM cms_roles WHERE realm IS NOT NULL GROUP BY realm, id HAVING count(*) > 1),
k_dn AS (SELECT count(*) AS n FROM documentgroup_names GROUP BY id HAVING count(*) > 1),
k_dg AS (SELECT count(*) AS n FROM document_groups GROUP BY id HAVING count(*) > 1),
k_cu AS (SELECT count(*) AS n FROM cms_users WHERE realm IS NOT NULL GROUP BY realm, id HAVING count(*) > 1),
k_rm AS (SELECT count(*) AS n FROM role_members GROUP BY id HAVING count(*) > 1),
k_pu AS (SELECT count(*) AS n FROM platform_users WHERE oid IS NOT NULL GROUP BY oid HAVING count(*) > 1),
k_ce AS (SELECT count(*) AS n FROM change_events GROUP BY seq HAVING count(*) > 1)
SELECT 'site_content' AS table_name, (SELECT count(*) FROM site_content) AS rows,
  (SELECT count(*) FROM site_content WHERE id IS NULL) AS null_keys, (SELECT coalesce(sum(n), 0) FROM k_sc) AS repeated_keys,
  (SELECT count(*) FROM site_content c WHERE c.parent > 0 AND c.parent NOT IN (SELECT id FROM site_content)) AS dangling
UNION ALL SELECT 'site_tmplvars', (SELECT count(*) FROM site_tmplvars), (SELECT count(*) FROM site_tmplvars WHERE id IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_tv), 0
UNION ALL SELECT 'site_tmplvar_contentvalues', (SELECT count(*) FROM site_tmplvar_contentvalues),
  (SELECT count(*) FROM site_tmplvar_contentvalues WHERE id IS NULL), (SELECT coalesce(sum(n), 0) FROM k_cv),
  (SELECT count(*) FROM site_tmplvar_contentvalues v WHERE v.contentid NOT IN (SELECT id FROM site_content))
UNION ALL SELECT 'site_templates', (SELECT count(*) FROM site_templates), (SELECT count(*) FROM site_templates WHERE id IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_st), 0
UNION ALL SELECT 'platform_apps', (SELECT count(*) FROM platform_apps), (SELECT count(*) FROM platform_apps WHERE oid IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_pa), 0
UNION ALL SELECT 'cms_roles', (SELECT count(*) FROM cms_roles), (SELECT count(*) FROM cms_roles WHERE realm IS NULL OR id IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_cr), 0
UNION ALL SELECT 'documentgroup_names', (SELECT count(*) FROM documentgroup_names),
  (SELECT count(*) FROM documentgroup_names WHERE id IS NULL), (SELECT coalesce(sum(n), 0) FROM k_dn), 0
UNION ALL SELECT 'document_groups', (SELECT count(*) FROM document_groups), (SELECT count(*) FROM document_groups WHERE id IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_dg),
  (SELECT count(*) FROM document_groups g WHERE g.document NOT IN (SELECT id FROM site_content))
UNION ALL SELECT 'cms_users', (SELECT count(*) FROM cms_users), (SELECT count(*) FROM cms_users WHERE realm IS NULL OR id IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_cu), 0
UNION ALL SELECT 'role_members', (SELECT count(*) FROM role_members), (SELECT count(*) FROM role_members WHERE id IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_rm),
  (SELECT count(*) FROM role_members m WHERE NOT EXISTS (SELECT 1 FROM cms_users u WHERE u.realm = m.realm AND u.id = m.member))
UNION ALL SELECT 'platform_users', (SELECT count(*) FROM platform_users), (SELECT count(*) FROM platform_users WHERE oid IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_pu), 0
UNION ALL SELECT 'change_events', (SELECT count(*) FROM change_events), (SELECT count(*) FROM change_events WHERE seq IS NULL),
  (SELECT coalesce(sum(n), 0) FROM k_ce), 0

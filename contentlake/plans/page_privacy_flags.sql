-- Page flags from the grants (id > 0) of the groups linking each page.
WITH g AS (SELECT n.id, u.g FROM documentgroup_names n, unnest(n.grants) AS u(g)),
f AS (
  SELECT c.id, c.privateweb AS sw, c.privatemgr AS sm,
    CASE WHEN EXISTS (SELECT 1 FROM document_groups l JOIN g ON g.id = l.document_group
                      WHERE l.document = c.id AND g.g.realm = 'web' AND g.g.id > 0) THEN 1 ELSE 0 END AS w,
    CASE WHEN EXISTS (SELECT 1 FROM document_groups l JOIN g ON g.id = l.document_group
                      WHERE l.document = c.id AND g.g.realm = 'mgr' AND g.g.id > 0) THEN 1 ELSE 0 END AS m
  FROM site_content c)
SELECT id, w AS privateweb, m AS privatemgr, (w IS DISTINCT FROM sw) OR (m IS DISTINCT FROM sm) AS stale FROM f

-- Platform page rows migrated from the legacy page tables, one per UID.
WITH dict AS (
  SELECT name, max(id) AS tid FROM site_tmplvars GROUP BY name
), attr AS (
  SELECT v.contentid, d.name, count(*) AS n, max(v.value) AS value
  FROM site_tmplvar_contentvalues v JOIN dict d ON v.tmplvarid = d.tid
  WHERE d.name IN ('PageUID', 'PageAppUID', 'PageReplaceAlias', 'PageDoUpdate', 'PageDefaultParentAlias')
  GROUP BY v.contentid, d.name
), pg AS (
  SELECT c.*,
    (SELECT CASE WHEN a.n = 1 THEN a.value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageUID') AS uid,
    (SELECT CASE WHEN a.n = 1 THEN a.value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageAppUID') AS app_uid,
    (SELECT CASE WHEN a.n = 1 THEN a.value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageReplaceAlias') AS replace_alias,
    (SELECT CASE WHEN a.n = 1 THEN a.value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageDoUpdate') AS do_update,
    (SELECT CASE WHEN a.n = 1 THEN a.value END FROM attr a WHERE a.contentid = c.id AND a.name = 'PageDefaultParentAlias') AS default_position,
    coalesce((SELECT max(a.n) FROM attr a WHERE a.contentid = c.id), 0) >= 2 AS tv_fault
  FROM site_content c
), ref AS (
  SELECT id,
    CASE WHEN regexp_full_match(lower(trim(uid)), '0x[0-9a-f]{32}') THEN lower(trim(uid)) END AS ruid,
    lower(trim(alias)) AS ak
  FROM pg
), excluded_apps AS (
  SELECT lower(oid) AS oid FROM platform_apps WHERE app_alias IN ('base.Core', 'base.ActionTest', 'base.CmsBridge')
), kept AS (
  SELECT * FROM pg
  WHERE (pagetitle IS NULL OR lower(pagetitle) NOT IN ('index', 'login', 'service', 'not-found'))
    AND uid IS NOT NULL AND regexp_full_match(uid, '0[xX][0-9a-fA-F]{32}')
    AND NOT tv_fault
    AND NOT (app_uid IS NOT NULL AND app_uid <> ''
             AND (NOT regexp_full_match(app_uid, '0[xX][0-9a-fA-F]{32}')
                  OR lower(app_uid) IN (SELECT oid FROM excluded_apps)))
  QUALIFY row_number() OVER (PARTITION BY lower(uid) ORDER BY id) = 1
)
SELECT
  lower(uid) AS oid,
  left(pagetitle, 50) AS name,
  description,
  introtext AS intro,
  alias,
  menuindex AS menu_index,
  CASE WHEN hidemenu = 1 THEN 0 ELSE 1 END AS menu_visible,
  CASE WHEN lower(alias) = 'login' THEN '{"widget_type":"LoginPrompt"}'
       WHEN lower(alias) = 'not-found' THEN NULL ELSE content END AS content,
  CASE WHEN regexp_full_match(app_uid, '0[xX][0-9a-fA-F]{32}') THEN lower(app_uid) END AS app_oid,
  (SELECT CASE WHEN count(*) = 1 THEN max(r.ruid) END FROM ref r
    WHERE r.ak = lower(trim(k.replace_alias)) AND r.ak <> '') AS replace_page_oid,
  CASE WHEN do_update IN ('0', '') THEN 0 ELSE 1 END AS auto_update_with_app,
  to_timestamp(createdon) AS created_on,
  to_timestamp(editedon) AS modified_on,
  coalesce((SELECT min(lower(p.oid)) FROM cms_users u JOIN platform_users p
              ON lower(trim(p.username)) = lower(trim(u.username))
            WHERE u.realm = 'mgr' AND u.id = k.createdby), '0x00000000000000000000000000000000') AS created_by_user_oid,
  coalesce((SELECT min(lower(p.oid)) FROM cms_users u JOIN platform_users p
              ON lower(trim(p.username)) = lower(trim(u.username))
            WHERE u.realm = 'mgr' AND u.id = k.editedby), '0x00000000000000000000000000000000') AS modified_by_user_oid,
  (SELECT r.ruid FROM ref r WHERE r.id = k.parent AND k.parent > 0) AS parent_oid,
  (SELECT CASE
      WHEN lower(t.content) LIKE '%desk.shell.html%' THEN '0x11aa0000000000000000000000000001'
      WHEN lower(t.content) LIKE '%desk.shell.mobile.html%' THEN '0x11aa0000000000000000000000000002'
      WHEN lower(t.content) LIKE '%grid.classic.html%' THEN '0x11aa0000000000000000000000000003'
      WHEN lower(t.content) LIKE '%admin.panel.html%' THEN '0x11aa0000000000000000000000000004'
      WHEN lower(t.content) LIKE '%droid.touch.html%' THEN '0x11aa0000000000000000000000000005'
      WHEN lower(t.content) LIKE '%embed.frame.html%' THEN '0x11aa0000000000000000000000000006'
    END FROM site_templates t WHERE t.id = k.template) AS page_template_oid,
  published,
  (SELECT r.ruid FROM ref r WHERE r.ak = lower(trim(split_part(k.default_position, ':', 1))) AND r.ak <> ''
    ORDER BY r.id LIMIT 1) AS default_menu_parent_oid,
  CASE WHEN position(':' IN default_position) > 0
        AND regexp_full_match(string_split(default_position, ':')[-1], '[0-9]+')
       THEN TRY_CAST(string_split(default_position, ':')[-1] AS INTEGER) END AS default_menu_index
FROM kept k

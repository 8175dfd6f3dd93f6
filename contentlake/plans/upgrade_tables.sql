-- Rows read and changed per table by the upgrade: body rewrites, app alias remap, JSON editor setting.
WITH body AS (
  SELECT content AS old,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(content,
      'base.Core.ShowWidgetPrefilled', 'base.Core.GoToPage'),
      'base.Core.GoToWidget', 'base.Core.GoToPage'),
      '"document_id":', '"page_id":'),
      '"action_document_id":', '"action_page_id":'),
      'paginate_default_page_size', 'paginate_page_size'),
      'DataList', 'DataCards'),
      'hide_toolbar_top', 'hide_header'),
      'hide_toolbar_bottom', 'hide_footer'),
      '"hide_toolbars":true', '"hide_header":true,"hide_footer":true'),
      '"hide_toolbars": true', '"hide_header":true,"hide_footer":true'),
      '"icon_name"', '"icon"'),
      '"page_id":', '"page_alias":'),
      'InputGroup', 'WidgetGroup') AS new
  FROM site_content
), app_id AS (
  SELECT max(id) AS tid FROM site_tmplvars WHERE name = 'PageAppUID'
), apps AS (
  SELECT lower(app_alias) AS k, min(lower(oid)) AS oid FROM platform_apps GROUP BY 1
), vals AS (
  SELECT v.value AS old, coalesce(a.oid, v.value) AS new
  FROM site_tmplvar_contentvalues v LEFT JOIN apps a ON a.k = lower(v.value)
  WHERE v.tmplvarid = (SELECT tid FROM app_id)
), users AS (
  SELECT realm,
    len(list_filter(settings, lambda s: s.setting_name = 'which_editor')) AS n,
    len(list_filter(settings, lambda s: s.setting_name = 'which_editor' AND s.setting_value = 'JsonEditor')) AS ok
  FROM cms_users
)
SELECT 'site_content' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE new IS DISTINCT FROM old) AS rows_changed FROM body
UNION ALL
SELECT 'site_tmplvar_contentvalues', (SELECT count(*) FROM site_tmplvar_contentvalues),
       (SELECT count(*) FROM vals WHERE new IS DISTINCT FROM old)
UNION ALL
SELECT 'cms_users', count(*), count(*) FILTER (WHERE realm = 'mgr' AND (n = 0 OR ok < n)) FROM users

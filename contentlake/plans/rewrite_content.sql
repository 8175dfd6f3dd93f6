-- Legacy widget names rewritten in order.
WITH x AS (SELECT id, content AS old,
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
  FROM site_content)
SELECT id, new AS content, coalesce(new <> old, false) AS changed FROM x

-- Each account's last stored value of every default setting, or the default when none is stored.
WITH d(setting_name, dflt) AS (
  VALUES ('language', 'english'), ('manager_language', 'english'), ('which_editor', 'none')
), s AS (
  SELECT realm, id, generate_subscripts(settings, 1) AS pos, unnest(settings) AS s FROM cms_users
), last AS (
  SELECT realm, id, s.setting_name AS setting_name, max(pos) AS pos FROM s GROUP BY ALL
), lastv AS (
  SELECT l.realm, l.id, l.setting_name, s.s.setting_value AS v
  FROM last l JOIN s ON s.realm = l.realm AND s.id = l.id AND s.pos = l.pos
)
SELECT u.realm, u.id, d.setting_name,
       CASE WHEN l.realm IS NOT NULL THEN l.v ELSE d.dflt END AS value,
       l.realm IS NULL AS is_default
FROM cms_users u CROSS JOIN d
LEFT JOIN lastv l ON l.realm = u.realm AND l.id = u.id AND l.setting_name = d.setting_name

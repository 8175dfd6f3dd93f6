-- Language settings mapped to locales, platform locales mapped back to languages, with language codes.
WITH m(lang, loc) AS (
  VALUES ('german', 'de_DE'), ('english', 'en_US'), ('francais', 'fr_FR'),
         ('bulgarian', 'bg_BG'), ('nederlands', 'nl_NL'), ('italian', 'it_IT')
), s AS (
  SELECT realm, id, unnest(settings) AS s FROM cms_users
), l AS (
  SELECT 'language' AS kind, realm || ':' || CAST(id AS VARCHAR) AS ref, s.setting_value AS value,
         coalesce((SELECT loc FROM m WHERE m.lang = s.setting_value), 'en_US') AS locale,
         s.setting_value AS language
  FROM s WHERE s.setting_name IN ('language', 'manager_language')
)
SELECT kind, ref, value, locale, language, split_part(locale, '_', 1) AS code FROM l
UNION ALL
SELECT 'locale', oid, locale, locale, (SELECT lang FROM m WHERE m.loc = p.locale) || '-utf8',
       split_part(locale, '_', 1)
FROM platform_users p WHERE locale IS NOT NULL

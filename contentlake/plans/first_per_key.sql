-- Lowest page id per normalised alias.
SELECT lower(trim(alias)) AS alias_key, min(id) AS page_id, count(*) AS copies
FROM site_content WHERE alias IS NOT NULL AND trim(alias) <> '' GROUP BY 1

-- Pages with a missing alias or title, or a shared alias.
WITH x AS (
  SELECT id,
    list_filter([CASE WHEN alias IS NULL OR trim(alias) = '' THEN 'alias' END,
                 CASE WHEN pagetitle IS NULL OR trim(pagetitle) = '' THEN 'pagetitle' END], lambda v: v IS NOT NULL) AS missing,
    alias IS NOT NULL AND trim(alias) <> '' AND
      (SELECT count(*) FROM site_content o WHERE lower(trim(o.alias)) = lower(trim(c.alias))) >= 2 AS repeated
  FROM site_content c)
SELECT id, missing, repeated FROM x WHERE len(missing) > 0 OR repeated

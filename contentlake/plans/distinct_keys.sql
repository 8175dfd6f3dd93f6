-- Distinct page/group link pairs with their row counts.
SELECT document, document_group, count(*) AS links FROM document_groups GROUP BY ALL

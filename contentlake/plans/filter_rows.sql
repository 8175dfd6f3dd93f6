-- Published pages with template 1, 2 or 3 whose title contains 'ros' in any case.
SELECT id, pagetitle FROM site_content
WHERE coalesce(contains(lower(pagetitle), 'ros'), false) AND published = 1 AND template IN (1, 2, 3)

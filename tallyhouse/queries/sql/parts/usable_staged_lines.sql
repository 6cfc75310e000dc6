SELECT *
FROM (${typed_staged_lines})
WHERE is_valid AND (entity = 'sessions' OR page_id IN (SELECT id FROM site_pages))

SELECT change_id, project, batch_end, page_id
FROM (${typed_staged_lines})
WHERE entity = 'events' AND page_id NOTNULL AND page_id NOT IN (SELECT id FROM site_pages)

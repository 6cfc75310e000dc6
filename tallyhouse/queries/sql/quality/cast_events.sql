SELECT change_id, batch_end, user_id, id, project, event_name, page_id, created_at
FROM (${typed_staged_lines})
WHERE is_valid AND entity = 'events'

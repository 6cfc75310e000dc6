SELECT change_id, batch_end, project, user_id, id, active, page_name, last_activity_at, created_at,
       updated_at
FROM (${typed_staged_lines})
WHERE is_valid AND entity = 'sessions'

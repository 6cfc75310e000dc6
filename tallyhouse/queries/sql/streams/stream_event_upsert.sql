SELECT DISTINCT ON (project, user_id, id) user_id, id, project, event_name, page_id, created_at
FROM (SELECT * FROM user_events UNION ALL BY NAME SELECT * FROM (${usable_messages}))
ORDER BY message_offset DESC NULLS LAST

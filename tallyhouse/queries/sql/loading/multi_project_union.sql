SELECT entity, source_id, project, user_id, id, active, page_name, last_activity_at, created_at,
       updated_at, event_name, page_id
FROM (
  SELECT 'sessions' AS entity, * FROM (${tagged_source_sessions})
  UNION ALL BY NAME
  SELECT 'events' AS entity, * FROM (${tagged_source_events})
)

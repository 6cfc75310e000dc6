-- The sessions and events once the rows of an enclosing `changes` are applied in order.
SELECT DISTINCT ON (entity, project, user_id, id)
       entity, project, user_id, id, active, page_name, last_activity_at, created_at, updated_at,
       event_name, page_id
FROM (
  SELECT 'sessions' AS entity, * FROM user_sessions
  UNION ALL BY NAME
  SELECT 'events' AS entity, * FROM user_events
  UNION ALL BY NAME
  SELECT * FROM changes
)
ORDER BY batch_end DESC NULLS LAST, change_id DESC

WITH stored AS (
  SELECT 'sessions' AS entity, * FROM user_sessions
  UNION ALL BY NAME
  SELECT 'events' AS entity, * FROM user_events
),
compared AS (
  SELECT entity, source_id, project, user_id, id,
         coalesce(w.updated_at, w.created_at) AS stored_change,
         nullif(concat_ws(',',
           CASE WHEN s.active <> w.active THEN 'active' END,
           CASE WHEN s.created_at <> w.created_at THEN 'created_at' END,
           CASE WHEN s.event_name <> w.event_name THEN 'event_name' END,
           CASE WHEN s.last_activity_at <> w.last_activity_at THEN 'last_activity_at' END,
           CASE WHEN s.page_id <> w.page_id THEN 'page_id' END,
           CASE WHEN s.page_name <> w.page_name THEN 'page_name' END,
           CASE WHEN s.updated_at <> w.updated_at THEN 'updated_at' END), '') AS changed_columns
  FROM (${multi_project_union}) AS s
  FULL JOIN stored AS w USING (entity, project, user_id, id)
)
SELECT entity, source_id, project, user_id, id,
       CASE WHEN stored_change IS NULL THEN 'missing'
            WHEN source_id IS NULL AND stored_change >= '2025-03-29' THEN 'extra'
            WHEN changed_columns NOTNULL THEN 'different' END AS status,
       changed_columns
FROM compared
WHERE status NOTNULL

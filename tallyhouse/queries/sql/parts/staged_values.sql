-- One row per staged line and column of its entity.
SELECT *
FROM (SELECT *, project AS line_project FROM staged_changes WHERE entity IN ('sessions', 'events'))
UNPIVOT INCLUDE NULLS (
  raw_value FOR column_name IN (project, user_id, id, active, page_name, last_activity_at,
                                created_at, updated_at, event_name, page_id)
)
WHERE column_name IN ('project', 'user_id', 'id', 'created_at')
   OR (entity = 'events') = (column_name IN ('event_name', 'page_id'))

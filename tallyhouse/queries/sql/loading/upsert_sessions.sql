WITH changes AS (${usable_staged_lines})
SELECT n.* EXCLUDE (entity, event_name, page_id),
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN (n.active, n.page_name, n.last_activity_at, n.created_at, n.updated_at)
               = (o.active, o.page_name, o.last_activity_at, o.created_at, o.updated_at)
              THEN 'unchanged'
            ELSE 'updated' END AS action
FROM (${warehouse_after_changes}) AS n
LEFT JOIN user_sessions AS o USING (project, user_id, id)
WHERE entity = 'sessions'

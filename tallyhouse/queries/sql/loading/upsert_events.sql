WITH changes AS (${usable_staged_lines})
SELECT user_id, id, project, n.event_name, n.page_id, n.created_at,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN (n.event_name, n.page_id, n.created_at) = (o.event_name, o.page_id, o.created_at)
              THEN 'unchanged'
            ELSE 'updated' END AS action
FROM (${warehouse_after_changes}) AS n
LEFT JOIN user_events AS o USING (project, user_id, id)
WHERE entity = 'events'

SELECT project, user_id, s.id AS session_id, e.id AS event_id,
       row_number() OVER (PARTITION BY project, user_id, s.id ORDER BY e.created_at, e.id)
         AS event_number,
       e.event_name, e.page_id, p.name AS page_name, e.created_at
FROM user_sessions AS s
JOIN user_events AS e USING (project, user_id)
LEFT JOIN site_pages AS p ON p.id = e.page_id
WHERE e.created_at BETWEEN s.created_at AND s.last_activity_at

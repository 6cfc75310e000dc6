SELECT project, user_id, s.id, count(*) AS amount_of_events_in_session,
       max(e.created_at) AS last_event_at
FROM user_sessions AS s
JOIN user_events AS e USING (project, user_id)
WHERE e.created_at BETWEEN s.created_at AND s.last_activity_at
GROUP BY ALL

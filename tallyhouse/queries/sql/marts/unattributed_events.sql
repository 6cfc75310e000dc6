SELECT project, user_id, e.id, e.created_at,
       CASE WHEN count(s.id) = 0 THEN 'no_session'
            WHEN bool_or(e.created_at BETWEEN s.created_at AND s.updated_at)
              THEN 'after_last_activity'
            ELSE 'outside' END AS reason
FROM user_events AS e
LEFT JOIN user_sessions AS s USING (project, user_id)
GROUP BY project, user_id, e.id, e.created_at
HAVING count(*) FILTER (e.created_at BETWEEN s.created_at AND s.last_activity_at) = 0

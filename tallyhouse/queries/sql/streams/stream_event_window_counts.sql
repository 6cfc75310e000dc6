SELECT project, time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start, event_name,
       count(DISTINCT (user_id, id)) AS n_events, count(DISTINCT user_id) AS n_users
FROM (${usable_messages})
GROUP BY ALL

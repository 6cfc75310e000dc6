SELECT project, created_at::DATE AS day, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users,
       sum(amount_of_events_in_session)::BIGINT AS n_events,
       count(*) FILTER (amount_of_events_in_session <= 1) AS n_bounces,
       count(first_successful_transaction) AS n_paying,
       count(first_successful_transaction) / count(*) AS conversion_rate,
       coalesce(sum(sum_in_usd), 0) AS revenue_usd
FROM user_sessions
JOIN (${session_overview}) USING (project, user_id, id)
GROUP BY ALL

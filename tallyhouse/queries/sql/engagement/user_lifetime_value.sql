SELECT project, user_id, min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(page_name) AS n_sessions, count(event_name) AS n_events,
       count(*) FILTER (success) AS n_payments,
       min(created_at) FILTER (success) AS first_payment_at,
       coalesce(sum(usd) FILTER (success), 0) AS revenue_usd
FROM (
  SELECT * FROM user_sessions
  UNION ALL BY NAME
  SELECT * FROM user_events
  UNION ALL BY NAME
  SELECT * FROM (${valued_transactions})
)
GROUP BY ALL

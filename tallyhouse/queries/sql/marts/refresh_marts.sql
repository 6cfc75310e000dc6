SELECT mart, project, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       sum(amount) AS total, max(time) AS latest
FROM (
  SELECT 'session_analytics' AS mart, project, user_id, sum_in_usd AS amount,
         first_successful_transaction AS time
  FROM (${session_analytics})
  UNION ALL
  SELECT 'user_sessions_with_events_count', project, user_id, amount_of_events_in_session, NULL
  FROM (${user_sessions_with_events_count})
  UNION ALL
  SELECT 'transactions_in_usd', project, user_id, amount_in_usd, created_at
  FROM (${transactions_in_usd})
  UNION ALL
  SELECT 'first_successful_transaction', project, user_id, NULL, created_at
  FROM (${first_successful_transaction})
  UNION ALL
  SELECT 'first_successful_transaction_in_usd', project, user_id, NULL, created_at
  FROM (${first_successful_transaction_in_usd})
  UNION ALL
  SELECT 'sum_of_transactions_in_session', project, user_id, sum_in_usd, NULL
  FROM (${sum_of_transactions_in_session})
)
GROUP BY ALL

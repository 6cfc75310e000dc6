WITH fed_transactions AS MATERIALIZED (${merged_transactions}),
     fed_rates AS MATERIALIZED (${merged_rates})
SELECT mart, project, user_id, id, * EXCLUDE (mart, project, user_id, id)
FROM (
  WITH user_transactions AS (SELECT * FROM fed_transactions),
       exchange_rates AS (SELECT * FROM fed_rates)
  SELECT 'transactions_in_usd' AS mart, * FROM (${transactions_in_usd})
  UNION ALL BY NAME
  SELECT 'first_successful_transaction' AS mart, * FROM (${first_successful_transaction})
  UNION ALL BY NAME
  SELECT 'first_successful_transaction_in_usd' AS mart, *
  FROM (${first_successful_transaction_in_usd})
  UNION ALL BY NAME
  SELECT 'sum_of_transactions_in_session' AS mart, * FROM (${sum_of_transactions_in_session})
  UNION ALL BY NAME
  SELECT 'session_analytics' AS mart, * FROM (${session_analytics})
)

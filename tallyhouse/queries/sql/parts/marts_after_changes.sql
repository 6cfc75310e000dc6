-- Every session with its marts once the rows of an enclosing `changes` are applied.
WITH loaded AS MATERIALIZED (${warehouse_after_changes})
SELECT *
FROM (
  WITH user_sessions AS (SELECT * FROM loaded WHERE entity = 'sessions'),
       user_events AS (SELECT * FROM loaded WHERE entity = 'events')
  SELECT project, user_id, id, updated_at, amount_of_events_in_session, sum_in_usd,
         first_successful_transaction, first_successful_transaction_in_usd
  FROM user_sessions
  LEFT JOIN (${user_sessions_with_events_count}) USING (project, user_id, id)
  LEFT JOIN (${session_analytics}) USING (project, user_id, id)
)

SELECT project, user_id, id,
       coalesce(amount_of_events_in_session, 0) AS amount_of_events_in_session,
       sum_in_usd, first_successful_transaction, first_successful_transaction_in_usd
FROM user_sessions
LEFT JOIN (${user_sessions_with_events_count}) USING (project, user_id, id)
LEFT JOIN (${paying_sessions}) USING (project, user_id, id)

SELECT project, user_id, s.id AS session_id, t.id AS transaction_id, t.created_at, t.amount,
       t.currency, t.success, t.created_at > s.last_activity_at AS after_last_activity
FROM user_sessions AS s
JOIN user_transactions AS t USING (project, user_id)
WHERE t.created_at BETWEEN s.created_at AND s.updated_at

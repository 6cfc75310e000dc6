SELECT s.*, count(*) AS n_transactions, min(t.created_at) AS first_transaction_at
FROM user_sessions AS s
JOIN user_transactions AS t USING (project, user_id)
GROUP BY ALL

-- The sessions that contain a payment, with their USD sum and first payments.
SELECT project, s.id, user_id, sum(t.usd) AS sum_in_usd,
       min(t.created_at) AS first_successful_transaction,
       min(t.created_at) FILTER (t.currency = 'USD') AS first_successful_transaction_in_usd
FROM user_sessions AS s
JOIN (${valued_transactions}) AS t USING (project, user_id)
WHERE t.success AND t.created_at BETWEEN s.created_at AND s.updated_at
GROUP BY ALL

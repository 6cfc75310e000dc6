SELECT project, user_id, min(created_at) AS first_payment_at,
       first(id ORDER BY created_at, id) AS transaction_id,
       min(created_at) FILTER (currency = 'USD') AS first_usd_payment_at
FROM (${successful_transactions})
GROUP BY ALL

SELECT project, user_id, id, created_at, amount, currency,
       lag(id) OVER equal_payments AS previous_id,
       lag(created_at) OVER equal_payments AS previous_at
FROM (${successful_transactions})
WHERE amount > 0
WINDOW equal_payments AS (PARTITION BY project, user_id, currency, amount ORDER BY created_at, id)
QUALIFY created_at <= previous_at + INTERVAL 1 MINUTE

SELECT DISTINCT ON (project, user_id, session_id)
       project, user_id, session_id AS id, transaction_id, created_at AS paid_at, amount, currency,
       min(created_at) FILTER (currency = 'USD') OVER (PARTITION BY project, user_id, session_id)
         AS first_usd_at
FROM (${session_transaction_join})
WHERE success
ORDER BY created_at, transaction_id

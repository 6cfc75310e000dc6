SELECT usd AS amount_in_usd, success, 'USD' AS currency, created_at, user_id, id, project
FROM (${valued_transactions})
WHERE usd IS NOT NULL

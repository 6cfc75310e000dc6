-- Every transaction with its day and its USD value, which is null without that day's rate.
SELECT t.*, t.created_at::DATE AS day, t.amount::DECIMAL(19, 4) * r.exchange_rate AS usd
FROM user_transactions AS t
LEFT JOIN exchange_rates AS r
  ON (r.currency_from, r.currency_to, r.currency_date) = (t.currency, 'USD', t.created_at::DATE)

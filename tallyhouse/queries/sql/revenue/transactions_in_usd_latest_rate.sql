SELECT project, user_id, id, currency, currency_date AS rate_date, exchange_rate,
       amount::DECIMAL(19, 4) * exchange_rate AS amount_in_usd
FROM user_transactions
ASOF LEFT JOIN (SELECT * FROM exchange_rates WHERE currency_to = 'USD')
  ON currency = currency_from AND created_at::DATE >= currency_date

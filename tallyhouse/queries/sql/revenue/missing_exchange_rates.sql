SELECT *,
       (SELECT max(currency_date)
        FROM exchange_rates
        WHERE currency_from = currency AND currency_to = 'USD' AND currency_date < day
       ) AS last_rate_date
FROM (
  SELECT currency, day, count(*) AS n_transactions, count(*) FILTER (success) AS n_successful,
         coalesce(sum(amount) FILTER (success), 0)::DECIMAL(28, 4) AS successful_amount
  FROM (${valued_transactions})
  WHERE usd IS NULL
  GROUP BY ALL
)

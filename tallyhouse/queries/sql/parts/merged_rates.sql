-- The rates once the valid arriving rows are applied in order.
SELECT DISTINCT ON (currency_from, currency_to, currency_date)
       currency_from, currency_to, currency_date, exchange_rate
FROM (
  SELECT * FROM exchange_rates
  UNION ALL BY NAME
  SELECT *
  FROM arriving_rates
  WHERE COLUMNS(*) NOTNULL AND length(currency_from) <= 10 AND length(currency_to) <= 10
)
ORDER BY change_id DESC NULLS LAST

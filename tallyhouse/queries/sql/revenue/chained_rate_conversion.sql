WITH RECURSIVE chains(day, codes, factor) AS (
  SELECT DISTINCT created_at::DATE, ['USD'], 1::DOUBLE FROM user_transactions
  UNION ALL
  SELECT day, list_prepend(currency_from, codes), factor * exchange_rate::DOUBLE
  FROM chains
  JOIN exchange_rates ON currency_date = day AND currency_to = codes[1]
  WHERE NOT list_contains(codes, currency_from)
),
best AS (SELECT DISTINCT ON (day, codes[1]) * FROM chains ORDER BY len(codes), codes)
SELECT project, user_id, id, (len(codes) - 1)::INTEGER AS n_hops,
       array_to_string(codes, '>') AS route, amount::DOUBLE * factor AS amount_in_usd
FROM user_transactions
LEFT JOIN best ON day = created_at::DATE AND codes[1] = currency

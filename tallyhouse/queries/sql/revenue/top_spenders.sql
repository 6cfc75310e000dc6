SELECT project, week_start,
       row_number() OVER (PARTITION BY project, week_start ORDER BY revenue_usd DESC, user_id)
         ::INTEGER AS place,
       user_id, revenue_usd, n_payments
FROM (
  SELECT project, date_trunc('week', day)::DATE AS week_start, user_id,
         sum(usd) AS revenue_usd, count(*) AS n_payments
  FROM (${valued_payments})
  GROUP BY ALL
)
QUALIFY place <= 10

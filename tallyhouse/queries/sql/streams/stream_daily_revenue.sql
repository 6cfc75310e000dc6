SELECT project, day, count(*) AS n_payments, count(*) - count(usd) AS n_unconverted,
       coalesce(sum(usd), 0) AS revenue_usd
FROM (${valued_transactions})
WHERE success
GROUP BY ALL

SELECT CASE grouping(project, day, currency)
         WHEN 0 THEN 'currency' WHEN 1 THEN 'day' WHEN 3 THEN 'project' ELSE 'all' END AS level,
       project, day, currency,
       count(*) AS n_transactions,
       count(*) FILTER (success) AS n_payments,
       count(*) FILTER (NOT success) AS n_failed,
       count(*) FILTER (success AND usd IS NULL) AS n_unconverted,
       count(DISTINCT (project, user_id)) FILTER (success) AS n_payers,
       coalesce(sum(usd) FILTER (success), 0) AS revenue_usd
FROM (${valued_transactions})
GROUP BY ROLLUP (project, day, currency)

WITH new_transactions AS MATERIALIZED (${merged_transactions}),
     new_rates AS MATERIALIZED (${merged_rates}),
     versions AS (
       SELECT 'old' AS version, * FROM user_transactions
       UNION ALL BY NAME
       SELECT 'new' AS version, * FROM new_transactions
       UNION ALL BY NAME
       SELECT 'added' AS version, *
       FROM new_transactions ANTI JOIN user_transactions USING (project, user_id, id)
     ),
     totals AS (
       SELECT project, created_at::DATE AS day,
              coalesce(sum(money * o.exchange_rate) FILTER (version = 'old'), 0) AS old_usd,
              coalesce(sum(money * n.exchange_rate) FILTER (version = 'old'), 0) AS repriced_usd,
              coalesce(sum(money * n.exchange_rate) FILTER (version = 'added'), 0) AS added_usd,
              coalesce(sum(money * n.exchange_rate) FILTER (version = 'new'), 0) AS new_usd
       FROM (SELECT *, amount::DECIMAL(19, 4) AS money FROM versions WHERE success)
       LEFT JOIN exchange_rates AS o
         ON (o.currency_from, o.currency_to, o.currency_date) = (currency, 'USD', created_at::DATE)
       LEFT JOIN new_rates AS n
         ON (n.currency_from, n.currency_to, n.currency_date) = (currency, 'USD', created_at::DATE)
       GROUP BY ALL
     )
SELECT project, day, old_usd, added_usd, repriced_usd - old_usd AS revalued_usd,
       new_usd - repriced_usd - added_usd AS corrected_usd, new_usd
FROM totals

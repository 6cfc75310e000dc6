WITH upserted AS MATERIALIZED (${upsert_sessions})
SELECT project, user_id, id,
       CASE WHEN o.sum_in_usd IS NULL THEN 'inserted'
            WHEN n.sum_in_usd IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       n.sum_in_usd, n.first_successful_transaction, n.first_successful_transaction_in_usd,
       o.sum_in_usd AS old_sum_in_usd
FROM (${session_analytics}) AS o
FULL JOIN (WITH user_sessions AS (SELECT * FROM upserted) ${session_analytics}) AS n
  USING (project, user_id, id)
WHERE o.sum_in_usd IS DISTINCT FROM n.sum_in_usd
   OR o.first_successful_transaction IS DISTINCT FROM n.first_successful_transaction
   OR o.first_successful_transaction_in_usd IS DISTINCT FROM n.first_successful_transaction_in_usd

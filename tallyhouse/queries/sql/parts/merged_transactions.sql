-- The transactions once the valid arriving rows are applied in order.
SELECT DISTINCT ON (project, user_id, id)
       project, user_id, id, created_at, amount, currency, success
FROM (
  SELECT * FROM user_transactions
  UNION ALL BY NAME
  SELECT *
  FROM arriving_transactions
  WHERE COLUMNS(* EXCLUDE success) NOTNULL AND length(project) <= 20 AND length(currency) <= 10
)
ORDER BY change_id DESC NULLS LAST

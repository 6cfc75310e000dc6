SELECT DISTINCT ON (f.project, f.user_id, f.id)
       f.project, f.user_id, f.id, f.created_at AS failed_at,
       r.id AS recovery_id, r.created_at AS recovered_at
FROM user_transactions AS f
LEFT JOIN (${successful_transactions}) AS r
  ON r.project = f.project AND r.user_id = f.user_id
 AND r.currency = f.currency AND r.amount = f.amount
 AND r.created_at > f.created_at AND r.created_at <= f.created_at + INTERVAL 24 HOUR
WHERE NOT f.success
ORDER BY r.created_at, r.id

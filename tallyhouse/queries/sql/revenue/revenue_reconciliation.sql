-- One row per payment and session that holds it, or a single row if no session does.
WITH held AS (
  SELECT p.project, p.day, p.usd, s.id AS session_id,
         row_number() OVER (PARTITION BY p.project, p.user_id, p.id) AS copy
  FROM (${valued_payments}) AS p
  LEFT JOIN user_sessions AS s
    ON s.project = p.project AND s.user_id = p.user_id
   AND p.created_at BETWEEN s.created_at AND s.updated_at
)
SELECT project, day,
       sum(usd) FILTER (copy = 1) AS revenue_usd,
       coalesce(sum(usd) FILTER (session_id IS NULL), 0) AS unattributed_usd,
       coalesce(sum(usd) FILTER (copy > 1), 0) AS overcounted_usd,
       coalesce(sum(usd) FILTER (session_id NOTNULL), 0) AS attributed_usd
FROM held
GROUP BY ALL

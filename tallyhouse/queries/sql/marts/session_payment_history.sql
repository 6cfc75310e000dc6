SELECT project, user_id, s.id,
       count(*) FILTER (t.created_at < s.created_at) AS n_before,
       count(*) FILTER (t.created_at BETWEEN s.created_at AND s.updated_at) AS n_during,
       count(*) FILTER (t.created_at >= s.created_at AND t.created_at > s.updated_at) AS n_after,
       max(t.created_at) FILTER (t.created_at < s.created_at) AS previous_payment_at
FROM user_sessions AS s
JOIN (${successful_transactions}) AS t USING (project, user_id)
GROUP BY ALL

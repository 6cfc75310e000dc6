SELECT DISTINCT ON (project, s.id) user_id, project, s.id, t.created_at
FROM user_sessions AS s
JOIN (${successful_transactions}) AS t USING (project, user_id)
ORDER BY t.created_at, user_id

SELECT DISTINCT ON (project, user_id, id) * EXCLUDE batch_end
FROM (SELECT * FROM user_sessions UNION ALL BY NAME SELECT * FROM (${cast_sessions}))
ORDER BY updated_at DESC, batch_end DESC NULLS LAST, change_id DESC

SELECT *
FROM (${tagged_source_sessions})
WHERE updated_at >= '2025-04-01 19:50:00' AND updated_at < '2025-04-01 20:00:00'

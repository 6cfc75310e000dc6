SELECT *
FROM (${tagged_source_events})
WHERE created_at >= '2025-04-01 19:50:00' AND created_at < '2025-04-01 20:00:00'

SELECT *
FROM (${multi_project_union})
WHERE coalesce(updated_at, created_at) >= '2025-04-01 19:50:00'
  AND coalesce(updated_at, created_at) < '2025-04-01 20:00:00'

WITH readings AS (
  SELECT location, observed_at::DATE AS day, * EXCLUDE (location, observed_at)
  FROM (${timed_history})
  UNION ALL
  SELECT * EXCLUDE response_id FROM (${new_readings})
)
SELECT * FROM (${readings_by_metric})

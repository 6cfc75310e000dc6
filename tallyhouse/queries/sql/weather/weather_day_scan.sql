SELECT location, observed_at::DATE AS day, datetime, speed, deg
FROM (${timed_history})
WHERE day IN ('2025-03-01', '2025-03-20', '2025-03-29')

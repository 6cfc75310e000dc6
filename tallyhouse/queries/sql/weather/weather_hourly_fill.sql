WITH observed AS (${hourly_temperatures}),
gaps AS (
  SELECT *, lead(temp) OVER by_hour AS next_temp,
         date_diff('hour', hour_start, lead(hour_start) OVER by_hour) AS distance
  FROM observed
  WINDOW by_hour AS (PARTITION BY location ORDER BY hour_start)
)
SELECT *, false AS filled FROM observed
UNION ALL
SELECT location, hour_start + to_hours(step), temp + (next_temp - temp) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps WHERE distance <= 25)

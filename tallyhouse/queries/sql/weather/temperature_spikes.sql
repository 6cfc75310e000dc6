WITH readings AS (
  SELECT DISTINCT location, datetime, temp, observed_at
  FROM (${timed_history})
  WHERE observed_at NOTNULL AND isfinite(temp)
)
SELECT location, r.datetime, r.temp, median(n.temp) AS median_temp, count(*) AS n_neighbours
FROM readings AS r
JOIN readings AS n USING (location)
WHERE n.observed_at <> r.observed_at
  AND n.observed_at >= r.observed_at - INTERVAL 3 HOUR
  AND n.observed_at <= r.observed_at + INTERVAL 3 HOUR
GROUP BY location, r.datetime, r.temp
HAVING n_neighbours >= 3 AND abs(r.temp - median_temp) > 10

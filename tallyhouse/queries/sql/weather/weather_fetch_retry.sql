WITH answers AS (
  SELECT *,
         row_number() OVER (PARTITION BY location, polled_at ORDER BY response_id) AS attempt,
         count(*) OVER (PARTITION BY location, polled_at) AS n_recorded,
         status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 AS retry
  FROM weather_responses
)
SELECT DISTINCT ON (location, polled_at)
       location, polled_at, lat, lon, attempt::INTEGER AS attempts, response_id, status, body,
       CASE WHEN retry THEN 'gave_up' WHEN status BETWEEN 200 AND 299 THEN 'ok' ELSE 'refused' END
         AS outcome
FROM answers
JOIN weather_locations USING (location)
WHERE NOT retry OR attempt IN (10, n_recorded)
ORDER BY attempt

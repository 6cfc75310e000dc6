SELECT location, observed_at::DATE AS day, count(*) AS n_readings,
       count(DISTINCT hour(observed_at)) AS n_hours,
       min(temp) FILTER (isfinite(temp)) AS min_temp,
       max(temp) FILTER (isfinite(temp)) AS max_temp,
       avg(temp) FILTER (isfinite(temp)) AS mean_temp,
       avg(pressure) AS mean_pressure,
       avg(speed) FILTER (isfinite(speed)) AS mean_speed,
       max(speed) FILTER (isfinite(speed)) AS max_speed
FROM (SELECT DISTINCT * FROM (${timed_history}) WHERE observed_at NOTNULL)
GROUP BY ALL

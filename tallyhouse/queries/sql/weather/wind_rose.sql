SELECT location, floor((deg + 11.25) / 22.5)::INTEGER % 16 AS sector, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share,
       avg(speed) AS mean_speed, max(speed) AS max_speed
FROM (SELECT DISTINCT * FROM weather_history)
WHERE isfinite(speed) AND speed > 0 AND deg BETWEEN 0 AND 360
GROUP BY location, sector

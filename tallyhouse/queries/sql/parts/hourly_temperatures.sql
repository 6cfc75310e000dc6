SELECT location, date_trunc('hour', observed_at) AS hour_start, avg(temp) AS temp
FROM (SELECT DISTINCT * FROM (${timed_history}) WHERE observed_at NOTNULL AND isfinite(temp))
GROUP BY ALL

-- The rows of an enclosing `readings`, once for each series.
SELECT 'temperature' AS metric, * EXCLUDE (speed, deg) FROM readings
UNION ALL BY NAME
SELECT 'wind' AS metric, * EXCLUDE (temp, feels_like, temp_min, temp_max, pressure) FROM readings

-- DuckDB lists some three-letter abbreviations beside the few that are IANA names.
WITH zones AS (
  SELECT name
  FROM pg_timezone_names()
  WHERE name NOT LIKE 'SystemV/%'
    AND (length(name) <> 3 OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC',
                                       'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
),
zoned AS (
  SELECT r.*, coalesce(zones.name, 'UTC') AS zone,
         timezone(zone, timezone('UTC', datetime::TIMESTAMP)) AS wall_clock
  FROM (${new_readings}) AS r
  LEFT JOIN weather_locations USING (location)
  LEFT JOIN zones ON zones.name = time_zone
)
SELECT response_id, location, zone AS time_zone, wall_clock::DATE AS day,
       strftime(wall_clock, '%Y-%m-%d %H:%M:%S') AS datetime,
       temp, feels_like, temp_min, temp_max, pressure, speed, deg
FROM zoned

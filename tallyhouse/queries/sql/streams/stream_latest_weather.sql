SELECT DISTINCT ON (location)
       location, response_id, dt, weather_classification, temperature, pressure, wind_speed,
       wind_direction_degree
FROM (${weather_parse})
ORDER BY dt DESC, response_id DESC

-- Both series of each usable answer side by side, in UTC.
SELECT response_id, location, epoch_ms(dt * 1000)::DATE AS day,
       strftime(epoch_ms(dt * 1000), '%Y-%m-%d %H:%M:%S') AS datetime,
       temperature AS temp, feels_like_temperature AS feels_like, minimal_temperature AS temp_min,
       maximal_temperature AS temp_max, pressure, wind_speed AS speed, wind_direction_degree AS deg
FROM (${weather_parse})

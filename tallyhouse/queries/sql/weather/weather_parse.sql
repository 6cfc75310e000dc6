SELECT response_id, location,
       (j ->> '$.coord.lat')::DOUBLE AS latitude,
       (j ->> '$.coord.lon')::DOUBLE AS longitude,
       j ->> '$.weather[0].main' AS weather_classification,
       j ->> '$.weather[0].description' AS weather_description,
       j ->> '$.sys.country' AS country,
       j ->> '$.name' AS location_name,
       (j ->> '$.main.temp')::DOUBLE AS temperature,
       (j ->> '$.main.feels_like')::DOUBLE AS feels_like_temperature,
       (j ->> '$.main.temp_min')::DOUBLE AS minimal_temperature,
       (j ->> '$.main.temp_max')::DOUBLE AS maximal_temperature,
       (j ->> '$.main.pressure')::BIGINT AS pressure,
       (j ->> '$.main.humidity')::BIGINT AS humidity,
       (j ->> '$.wind.speed')::DOUBLE AS wind_speed,
       (j ->> '$.wind.deg')::BIGINT AS wind_direction_degree,
       (j ->> '$.wind.gust')::DOUBLE AS wind_gust,
       (j ->> '$.clouds.all')::BIGINT AS clouds,
       (j ->> '$.dt')::BIGINT AS dt
FROM (${decoded_responses})
WHERE reason IS NULL

-- Each weather answer with its body as JSON, and the reason if it cannot be stored.
WITH expected(paths, kinds) AS (
  VALUES (['$.coord', '$.weather[0]', '$.sys', '$.main', '$.wind', '$.clouds'], ['OBJECT']),
         (['$.weather'], ['ARRAY']),
         (['$.weather[0].main', '$.weather[0].description', '$.sys.country', '$.name'],
          ['VARCHAR']),
         (['$.coord.lat', '$.coord.lon', '$.main.temp', '$.main.feels_like', '$.main.temp_min',
           '$.main.temp_max', '$.wind.speed', '$.wind.gust'], ['DOUBLE', 'BIGINT', 'UBIGINT']),
         (['$.main.pressure', '$.main.humidity', '$.wind.deg', '$.clouds.all', '$.dt'],
          ['BIGINT', 'UBIGINT'])
),
bodies AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM weather_responses)
SELECT *,
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' OR EXISTS (
              SELECT 1
              FROM (SELECT unnest(paths) AS path, kinds FROM expected)
              WHERE json_type(j, path) <> 'NULL'
                AND (json_type(j, path) NOT IN kinds
                     OR (kinds[1] = 'BIGINT' AND TRY_CAST(j ->> path AS BIGINT) IS NULL))
            ) THEN 'malformed'
            WHEN coalesce(json_array_length(j, '$.weather'), 0) = 0 THEN 'no_weather'
            WHEN (TRY_CAST(j ->> 'dt' AS BIGINT) BETWEEN 0 AND 253402214399) IS NOT TRUE
              THEN 'no_dt'
       END AS reason
FROM bodies

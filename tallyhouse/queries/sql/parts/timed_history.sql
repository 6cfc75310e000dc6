-- Every history row with its time, which is null unless `datetime` is valid.
SELECT *,
       CASE WHEN strftime(TRY_CAST(datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = datetime
                 AND length(datetime) = 19 AND datetime NOT LIKE '0000%'
            THEN datetime::TIMESTAMP END AS observed_at
FROM weather_history

SELECT *, count(*) OVER (PARTITION BY location, datetime) AS n_copies
FROM weather_history
QUALIFY 1 = row_number() OVER (
  PARTITION BY location, datetime
  ORDER BY list_count([temp, feels_like, temp_min, temp_max, pressure, speed, deg]) DESC,
           temp DESC NULLS LAST, feels_like DESC NULLS LAST, temp_min DESC NULLS LAST,
           temp_max DESC NULLS LAST, pressure DESC NULLS LAST, speed DESC NULLS LAST,
           deg DESC NULLS LAST
)

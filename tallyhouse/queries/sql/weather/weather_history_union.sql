SELECT * FROM weather_history
UNION ALL
SELECT * EXCLUDE (response_id, day) FROM (${new_readings})

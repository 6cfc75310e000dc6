WITH readings AS (${new_readings})
SELECT * FROM (${readings_by_metric})

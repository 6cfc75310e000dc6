SELECT * EXCLUDE (day, speed, deg) FROM (${new_readings})

SELECT response_id, location, datetime, speed, deg FROM (${new_readings})

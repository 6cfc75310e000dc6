SELECT response_id, location, status, body, reason FROM (${decoded_responses}) WHERE reason NOTNULL

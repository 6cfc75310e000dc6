SELECT * EXCLUDE reason FROM (${decoded_messages}) WHERE reason IS NULL

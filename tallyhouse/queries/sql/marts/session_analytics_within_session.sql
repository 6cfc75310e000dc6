SELECT * FROM (${paying_sessions}) WHERE sum_in_usd IS NOT NULL

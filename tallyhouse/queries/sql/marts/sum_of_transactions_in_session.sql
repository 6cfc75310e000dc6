SELECT user_id, id, project, sum_in_usd FROM (${session_analytics_within_session})

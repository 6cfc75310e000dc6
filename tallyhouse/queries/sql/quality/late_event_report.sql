SELECT project, date_trunc('hour', received_at) AS received_hour, count(*) AS n_events,
       count(*) FILTER (lag > 600) AS n_late, max(lag) AS max_lag_seconds
FROM (
  SELECT DISTINCT ON (project, user_id, id)
         *, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag
  FROM (${usable_messages})
  ORDER BY message_offset
)
GROUP BY ALL

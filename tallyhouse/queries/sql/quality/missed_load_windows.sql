SELECT *, ceil(epoch(next_end - previous_end) / 600)::BIGINT - 1 AS n_windows,
       (SELECT count(*)
        FROM source_events AS e
        WHERE left(e.source_id, 10) = project
          AND e.created_at >= previous_end AND e.created_at < next_end - INTERVAL 10 MINUTE
       ) AS n_source_events
FROM (
  SELECT project, lag(batch_end) OVER (PARTITION BY project ORDER BY batch_end) AS previous_end,
         batch_end AS next_end
  FROM staged_changes
)
WHERE next_end > previous_end + INTERVAL 10 MINUTE

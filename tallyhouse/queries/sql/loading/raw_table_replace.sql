SELECT *
FROM staged_changes
WHERE entity IN ('sessions', 'events')
QUALIFY batch_end = max(batch_end) OVER (PARTITION BY project)

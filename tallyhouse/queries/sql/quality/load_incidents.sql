WITH verdicts AS (${staged_batch_verdicts})
SELECT project, min(batch_end) AS first_batch_end, max(batch_end) AS last_batch_end, recovered_at,
       count(*) AS n_batches, sum(n_sessions + n_events)::BIGINT AS n_rows_held,
       sum(n_invalid)::BIGINT AS n_invalid, sum(n_unknown_page)::BIGINT AS n_unknown_page,
       sum(n_repeated_keys)::BIGINT AS n_repeated_keys
FROM (
  SELECT *, (SELECT min(batch_end) FROM verdicts AS later
             WHERE later.project = v.project AND later.batch_end > v.batch_end AND later.accepted
            ) AS recovered_at
  FROM verdicts AS v
  WHERE NOT accepted
)
GROUP BY project, recovered_at

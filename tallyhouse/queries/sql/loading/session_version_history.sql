WITH per_batch AS (
  SELECT DISTINCT ON (project, user_id, id, batch_end)
         *, (active, page_name, last_activity_at, created_at, updated_at) AS content
  FROM (${cast_sessions})
  ORDER BY change_id DESC
),
versions AS (
  SELECT *
  FROM per_batch
  QUALIFY content IS DISTINCT FROM
          lag(content) OVER (PARTITION BY project, user_id, id ORDER BY batch_end)
)
SELECT project, user_id, id, row_number() OVER by_batch AS version, active, page_name,
       last_activity_at, created_at, updated_at, batch_end AS valid_from,
       lead(batch_end) OVER by_batch AS valid_to
FROM versions
WINDOW by_batch AS (PARTITION BY project, user_id, id ORDER BY batch_end)

WITH marked AS (
  SELECT *, lag(created_at) OVER (PARTITION BY project, user_id ORDER BY created_at, id) AS before
  FROM user_events
),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR created_at > before + INTERVAL 30 MINUTE)
              OVER (PARTITION BY project, user_id ORDER BY created_at, id) AS visit_number
  FROM marked
)
SELECT project, user_id, visit_number, min(created_at) AS started_at, max(created_at) AS ended_at,
       first(page_id ORDER BY created_at, id) AS entry_page_id,
       last(page_id ORDER BY created_at, id) AS exit_page_id, count(*) AS n_events
FROM numbered
GROUP BY ALL

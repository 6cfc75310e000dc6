SELECT *, n_invalid + n_unknown_page + n_repeated_keys = 0 AS accepted
FROM (
  SELECT project, batch_end,
         count(*) FILTER (entity = 'sessions') AS n_sessions,
         count(*) FILTER (entity = 'events') AS n_events,
         count(*) FILTER (NOT is_valid) AS n_invalid,
         count(*) FILTER (is_valid AND entity = 'events' AND NOT known_page) AS n_unknown_page,
         count(DISTINCT (entity, user_id, id)) FILTER (is_valid AND n_alike > 1) AS n_repeated_keys
  FROM (
    SELECT *, page_id IN (SELECT id FROM site_pages) AS known_page,
           count(*) OVER (PARTITION BY project, batch_end, entity, user_id, id, is_valid) AS n_alike
    FROM (${typed_staged_lines})
  )
  GROUP BY ALL
)

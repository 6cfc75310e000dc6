WITH neighbours AS (
  SELECT project, page_id AS to_page_id,
         lag(page_id) OVER (PARTITION BY project, user_id, session_id ORDER BY event_number)
           AS from_page_id
  FROM (${session_event_join})
)
SELECT project, from_page_id, to_page_id, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY project, from_page_id) AS share
FROM neighbours
WHERE from_page_id <> to_page_id
GROUP BY project, from_page_id, to_page_id

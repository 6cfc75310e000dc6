SELECT *, row_number() OVER (PARTITION BY project, day ORDER BY n_users DESC, page_id)::INTEGER
            AS place
FROM (
  SELECT project, e.created_at::DATE AS day, page_id, name AS page_name, count(*) AS n_events,
         count(*) FILTER (event_name = 'page_view') AS n_views, count(DISTINCT user_id) AS n_users
  FROM user_events AS e
  LEFT JOIN site_pages ON site_pages.id = page_id
  GROUP BY ALL
)

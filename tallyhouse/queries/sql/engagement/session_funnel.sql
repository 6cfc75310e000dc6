WITH viewed AS (
  SELECT *, (SELECT min(created_at) FROM user_events AS e
             WHERE e.project = s.project AND e.user_id = s.user_id AND event_name = 'page_view'
               AND e.created_at BETWEEN s.created_at AND s.last_activity_at) AS viewed_at
  FROM user_sessions AS s
),
carted AS (
  SELECT *, (SELECT min(created_at) FROM user_events AS e
             WHERE e.project = s.project AND e.user_id = s.user_id AND event_name = 'add_to_cart'
               AND e.created_at BETWEEN s.viewed_at AND s.last_activity_at) AS carted_at
  FROM viewed AS s
),
checked_out AS (
  SELECT *, (SELECT min(created_at) FROM user_events AS e
             WHERE e.project = s.project AND e.user_id = s.user_id AND event_name = 'checkout'
               AND e.created_at BETWEEN s.carted_at AND s.last_activity_at) AS checked_out_at
  FROM carted AS s
),
paid AS (
  SELECT *, (SELECT min(created_at) FROM user_transactions AS t
             WHERE t.project = s.project AND t.user_id = s.user_id AND success
               AND t.created_at BETWEEN s.checked_out_at AND s.updated_at) AS paid_at
  FROM checked_out AS s
)
SELECT project, created_at::DATE AS day, count(*) AS n_sessions, count(viewed_at) AS n_viewed,
       count(carted_at) AS n_carted, count(checked_out_at) AS n_checked_out,
       count(paid_at) AS n_paid
FROM paid
GROUP BY ALL

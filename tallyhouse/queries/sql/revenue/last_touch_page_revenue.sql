WITH credited AS (
  SELECT DISTINCT ON (p.project, p.user_id, p.id) p.project, p.usd, e.page_id
  FROM (${valued_payments}) AS p
  LEFT JOIN user_events AS e
    ON e.project = p.project AND e.user_id = p.user_id
   AND e.created_at <= p.created_at AND e.created_at >= p.created_at - INTERVAL 30 MINUTE
  ORDER BY e.created_at DESC, e.id DESC
)
SELECT project, page_id, name AS page_name, count(*) AS n_payments, sum(usd) AS revenue_usd
FROM credited
LEFT JOIN site_pages ON site_pages.id = page_id
GROUP BY ALL

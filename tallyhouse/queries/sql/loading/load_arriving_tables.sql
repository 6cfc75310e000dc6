SELECT 'transactions' AS entity, * FROM (${merged_transactions})
UNION ALL BY NAME
SELECT 'rates' AS entity, * FROM (${merged_rates})
UNION ALL BY NAME
(
  SELECT DISTINCT ON (id) 'pages' AS entity, id, name, created_at
  FROM (
    SELECT * FROM site_pages
    UNION ALL BY NAME
    SELECT * FROM arriving_pages WHERE COLUMNS(*) NOTNULL AND length(name) <= 50
  )
  ORDER BY change_id DESC NULLS LAST
)

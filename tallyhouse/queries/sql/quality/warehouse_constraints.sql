WITH counts AS (
  SELECT 'user_sessions' AS table_name,
         count(*) - count(COLUMNS('(.*)')) AS "not_null:\1",
         count(*) FILTER (length(project) > 20) AS "max_length:project",
         count(*) FILTER (length(page_name) > 50) AS "max_length:page_name",
         (SELECT count(*)
          FROM (SELECT 1 FROM user_sessions GROUP BY project, user_id, id HAVING count(*) > 1)
         ) AS "primary_key:project,user_id,id"
  FROM user_sessions
  UNION ALL BY NAME
  SELECT 'user_events' AS table_name,
         count(*) - count(COLUMNS('(.*)')) AS "not_null:\1",
         count(*) FILTER (length(project) > 20) AS "max_length:project",
         count(*) FILTER (length(event_name) > 50) AS "max_length:event_name",
         count(*) FILTER (page_id NOT IN (SELECT id FROM site_pages)) AS "foreign_key:page_id",
         (SELECT count(*)
          FROM (SELECT 1 FROM user_events GROUP BY project, user_id, id HAVING count(*) > 1)
         ) AS "primary_key:project,user_id,id"
  FROM user_events
  UNION ALL BY NAME
  SELECT 'user_transactions' AS table_name,
         count(*) - count(COLUMNS('(project|.*id|created_at|amount|currency)')) AS "not_null:\1",
         count(*) FILTER (length(project) > 20) AS "max_length:project",
         count(*) FILTER (length(currency) > 10) AS "max_length:currency",
         (SELECT count(*)
          FROM (SELECT 1 FROM user_transactions GROUP BY project, user_id, id HAVING count(*) > 1)
         ) AS "primary_key:project,user_id,id"
  FROM user_transactions
  UNION ALL BY NAME
  SELECT 'exchange_rates' AS table_name,
         count(*) - count(COLUMNS('(.*)')) AS "not_null:\1",
         count(*) FILTER (length(currency_from) > 10) AS "max_length:currency_from",
         count(*) FILTER (length(currency_to) > 10) AS "max_length:currency_to",
         (SELECT count(*)
          FROM (SELECT 1 FROM exchange_rates GROUP BY currency_from, currency_to, currency_date
                HAVING count(*) > 1)
         ) AS "primary_key:currency_from,currency_to,currency_date"
  FROM exchange_rates
  UNION ALL BY NAME
  SELECT 'site_pages' AS table_name,
         count(*) - count(COLUMNS('(.*)')) AS "not_null:\1",
         count(*) FILTER (length(name) > 50) AS "max_length:name",
         (SELECT count(*) FROM (SELECT 1 FROM site_pages GROUP BY id HAVING count(*) > 1))
           AS "primary_key:id"
  FROM site_pages
)
SELECT table_name, split_part(label, ':', 1) AS rule, split_part(label, ':', 2) AS column_name,
       n_breaches
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME label VALUE n_breaches)

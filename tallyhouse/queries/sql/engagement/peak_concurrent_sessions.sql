WITH spans AS (
  SELECT *, date_trunc('hour', created_at) AS hour_start
  FROM user_sessions
  WHERE created_at <= last_activity_at
),
-- The number of open sessions can only peak at the top of the hour or when one begins.
instants AS (
  SELECT DISTINCT project, hour_start, unnest([hour_start, created_at]) AS instant FROM spans
),
levels AS (
  SELECT project, i.hour_start, instant, count(*) AS n_open
  FROM instants AS i
  JOIN spans USING (project)
  WHERE instant BETWEEN created_at AND last_activity_at
  GROUP BY ALL
)
SELECT DISTINCT ON (project, hour_start)
       project, hour_start, n_started, n_open AS peak_sessions, instant AS peak_at
FROM levels
JOIN (SELECT project, hour_start, count(*) AS n_started FROM spans GROUP BY ALL)
  USING (project, hour_start)
ORDER BY n_open DESC, instant

WITH active AS (
  SELECT DISTINCT project, user_id, created_at::DATE AS day,
         min(created_at::DATE) OVER (PARTITION BY project, user_id) AS first_day
  FROM user_events
)
SELECT project, d.day,
       count(*) FILTER (a.day = d.day) AS daily_users,
       count(*) FILTER (a.first_day = d.day) AS new_users,
       count(DISTINCT a.user_id) AS weekly_users
FROM (SELECT DISTINCT project, day FROM active) AS d
JOIN active AS a USING (project)
WHERE a.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL

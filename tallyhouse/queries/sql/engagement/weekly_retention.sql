WITH weeks AS (
  SELECT project, user_id, date_trunc('week', created_at)::DATE AS week,
         min(week) OVER (PARTITION BY project, user_id) AS cohort_week
  FROM user_sessions
),
cohorts AS (
  SELECT project, cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT project, cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number,
       count(DISTINCT user_id) AS n_users, cohort_size, n_users / cohort_size AS retention
FROM weeks
JOIN cohorts USING (project, cohort_week)
GROUP BY project, cohort_week, week_number, cohort_size

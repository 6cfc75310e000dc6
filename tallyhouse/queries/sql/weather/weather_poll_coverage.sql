SELECT location, polled_at::DATE AS day, count(*) AS n_answers, count(reason) AS n_rejected,
       count(DISTINCT polled_at) AS n_polls,
       count(DISTINCT polled_at) FILTER (reason IS NULL) AS n_usable_polls,
       count(DISTINCT j ->> 'dt') FILTER (reason IS NULL) AS n_observations
FROM (${decoded_responses})
GROUP BY ALL

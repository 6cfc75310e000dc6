SELECT entity, project, batch_end, user_id, id, count(*) AS n,
       min(change_id) AS first_change_id, max(change_id) AS last_change_id
FROM (${typed_staged_lines})
WHERE user_id NOTNULL AND id NOTNULL
GROUP BY ALL
HAVING n > 1

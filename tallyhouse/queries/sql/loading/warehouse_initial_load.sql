SELECT * EXCLUDE (source_id, batch_end, faulty)
FROM (${checked_source_rows})
QUALIFY NOT faulty AND count(*) OVER (PARTITION BY entity, project, user_id, id) = 1

SELECT change_id, entity, line_project AS project, batch_end, column_name
FROM (${staged_values})
WHERE raw_value IS NULL

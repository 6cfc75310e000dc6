WITH typed AS (
  UNPIVOT (SELECT change_id, COLUMNS(* EXCLUDE change_id)::VARCHAR FROM (${typed_staged_lines}))
  ON COLUMNS(* EXCLUDE change_id) INTO NAME column_name VALUE typed_value
)
SELECT change_id, column_name,
       CASE WHEN column_name = 'project' AND length(raw_value) > 20 THEN 'too_long'
            WHEN column_name LIKE '%name' AND length(raw_value) > 50 THEN 'too_long'
            WHEN typed_value IS NULL THEN 'uncastable'
            WHEN column_name LIKE '%id' AND TRY_CAST(typed_value AS INTEGER) IS NULL
              THEN 'over_32_bits'
       END AS rule,
       raw_value
FROM (${staged_values})
LEFT JOIN typed USING (change_id, column_name)
WHERE raw_value NOTNULL AND rule NOTNULL

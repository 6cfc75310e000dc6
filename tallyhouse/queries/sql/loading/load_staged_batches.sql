WITH changes AS (
  SELECT *
  FROM (${typed_staged_lines})
  SEMI JOIN (SELECT * FROM (${staged_batch_verdicts}) WHERE accepted) USING (project, batch_end)
)
SELECT * FROM (${warehouse_after_changes})

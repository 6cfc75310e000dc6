-- The source rows whose project has no faulty row and no repeated key in their load window.
SELECT *, 0 AS change_id
FROM (${checked_source_rows})
SEMI JOIN (
  SELECT project, batch_end
  FROM (${checked_source_rows})
  GROUP BY ALL
  HAVING NOT bool_or(faulty) AND count(*) = count(DISTINCT (entity, user_id, id))
) USING (project, batch_end)

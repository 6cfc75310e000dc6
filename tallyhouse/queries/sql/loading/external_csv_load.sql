WITH changes AS (
  SELECT * EXCLUDE batch_end, day AS batch_end, source_id AS change_id
  FROM (SELECT *, coalesce(updated_at, created_at)::DATE AS day FROM (${checked_source_rows}))
  QUALIFY NOT bool_or(faulty) OVER (PARTITION BY source_id, day)
)
SELECT * FROM (${warehouse_after_changes})

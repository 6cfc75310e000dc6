WITH changes AS (
  SELECT *
  FROM (${accepted_source_rows})
  WHERE batch_end > '2025-03-31 00:00:00' AND batch_end <= '2025-04-01 20:00:00'
)
SELECT * FROM (${warehouse_after_changes})

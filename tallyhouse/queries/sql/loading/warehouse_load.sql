WITH changes AS (SELECT * FROM (${accepted_source_rows}) WHERE batch_end = '2025-04-01 20:00:00')
SELECT * FROM (${marts_after_changes})

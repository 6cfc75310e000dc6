WITH changes AS (${usable_staged_lines})
SELECT * FROM (${marts_after_changes})

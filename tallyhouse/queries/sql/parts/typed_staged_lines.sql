-- The staged lines with each unreadable value as null, and whether the line is valid.
SELECT *,
       coalesce(
         length(project) <= 20 AND user_id NOTNULL AND id NOTNULL AND created_at NOTNULL
         AND CASE entity
               WHEN 'sessions' THEN length(page_name) <= 50 AND active NOTNULL
                                    AND last_activity_at NOTNULL AND updated_at NOTNULL
               WHEN 'events' THEN length(event_name) <= 50 AND page_id NOTNULL
             END,
         false) AS is_valid
FROM (
  SELECT change_id, batch_end, entity, project, page_name, event_name,
         CASE WHEN regexp_full_match(COLUMNS('^(user_id|id|page_id)$'), ' *[+-]?[0-9]+ *')
              THEN TRY_CAST(COLUMNS('^(user_id|id|page_id)$') AS BIGINT) END AS "\1",
         CASE WHEN regexp_full_match(COLUMNS('^(.*_at)$'),
                                     ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *')
                   AND trim(COLUMNS('^(.*_at)$')) NOT LIKE '0000%'
              THEN TRY_CAST(trim(COLUMNS('^(.*_at)$')) AS TIMESTAMP) END AS "\1",
         CASE WHEN lower(trim(active, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
              WHEN lower(trim(active, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
         END AS active
  FROM staged_changes
  WHERE entity IN ('sessions', 'events')
)

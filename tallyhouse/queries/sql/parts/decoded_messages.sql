-- Each distinct message with the fields of its payload that are well-formed, and its reason.
WITH objects AS (
  SELECT DISTINCT message_offset, received_at,
         CASE WHEN json_valid(payload) THEN payload::JSON END AS j
  FROM event_messages
),
fields AS (
  SELECT message_offset, received_at, json_type(j) AS kind,
         CASE WHEN json_type(j, 'user_id') LIKE '%BIGINT'
              THEN TRY_CAST(j ->> 'user_id' AS BIGINT) END AS user_id,
         CASE WHEN json_type(j, 'id') LIKE '%BIGINT' THEN TRY_CAST(j ->> 'id' AS BIGINT) END AS id,
         CASE WHEN json_type(j, 'project') = 'VARCHAR' THEN j ->> 'project' END AS project,
         CASE WHEN json_type(j, 'event_name') = 'VARCHAR' THEN j ->> 'event_name' END AS event_name,
         CASE WHEN json_type(j, 'page_id') LIKE '%BIGINT'
              THEN TRY_CAST(j ->> 'page_id' AS BIGINT) END AS page_id,
         CASE WHEN regexp_full_match(j ->> 'created_at',
                                     '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                   AND (j ->> 'created_at') NOT LIKE '0000%'
              THEN TRY_CAST(j ->> 'created_at' AS TIMESTAMP) END AS created_at
  FROM objects
)
SELECT * EXCLUDE kind,
       CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (user_id NOTNULL AND id NOTNULL AND page_id NOTNULL AND created_at NOTNULL
                  AND length(project) <= 20 AND length(event_name) <= 50) IS NOT TRUE THEN 'invalid'
            WHEN page_id NOT IN (SELECT id FROM site_pages) THEN 'unknown_page' END AS reason
FROM fields

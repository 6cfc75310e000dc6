WITH fed_events AS MATERIALIZED (${stream_event_upsert}),
     fed_transactions AS MATERIALIZED (${merged_transactions}),
     changes AS (SELECT * FROM (${usable_staged_lines}) WHERE entity = 'sessions')
SELECT *
FROM (
  WITH user_events AS (SELECT * FROM fed_events),
       user_transactions AS (SELECT * FROM fed_transactions)
  SELECT * FROM (${marts_after_changes})
)

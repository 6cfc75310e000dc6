SELECT *, left(source_id, 10) AS project FROM source_events

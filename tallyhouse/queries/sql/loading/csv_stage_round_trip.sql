SELECT * FROM (${tagged_source_events})

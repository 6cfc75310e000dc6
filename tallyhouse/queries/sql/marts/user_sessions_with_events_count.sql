SELECT * EXCLUDE last_event_at FROM (${stream_session_event_counts})

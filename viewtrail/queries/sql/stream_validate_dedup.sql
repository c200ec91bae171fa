-- uses: clean_rows
SELECT event_id, user_id, session_id, event_type, properties, event_ts, ingest_ts FROM clean_rows

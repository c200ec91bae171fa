-- uses: raw_rows
-- The clean events, with their readable payload.
SELECT *
FROM raw_rows
WHERE validation_status = 'PASS'
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts, ingest_ts, user_id, session_id NULLS FIRST, event_type, event_timestamp,
        device_type NULLS FIRST, app_version NULLS FIRST, properties NULLS FIRST
) = 1

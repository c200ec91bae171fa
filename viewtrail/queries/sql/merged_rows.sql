-- uses: arrivals
-- The clean events of both feeds together.
SELECT *, bool_or(NOT from_bus) OVER (PARTITION BY event_id) AS was_stored
FROM arrivals
WHERE validation_status = 'PASS'
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts, ingest_ts, user_id, session_id NULLS FIRST, event_type, event_timestamp,
        device_type NULLS FIRST, app_version NULLS FIRST, properties NULLS FIRST, from_bus
) = 1

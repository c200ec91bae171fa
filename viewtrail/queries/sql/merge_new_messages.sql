-- uses: merged_rows
SELECT
    event_id, user_id, event_type, event_ts, ingest_ts,
    CASE WHEN NOT was_stored THEN 'inserted' WHEN from_bus THEN 'replaced' ELSE 'kept' END
        AS merge_action
FROM merged_rows

-- uses: raw_rows
SELECT * EXCLUDE (event_ts, payload, is_malformed, validation_status)
FROM raw_rows
WHERE is_malformed

-- uses: raw_rows
SELECT * EXCLUDE (event_ts, payload, is_malformed) FROM raw_rows

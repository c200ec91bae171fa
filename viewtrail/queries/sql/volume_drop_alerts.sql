-- uses: stream_volume_rollup
SELECT ts, previous_count
FROM (
    SELECT ts + INTERVAL 5 MINUTE AS ts, event_count AS previous_count FROM stream_volume_rollup
)
WHERE ts NOT IN (SELECT ts FROM stream_volume_rollup)
    AND ts >= (SELECT min(ingest_ts) FROM raw_rows)
    AND ts + INTERVAL 5 MINUTE <= (SELECT max(ingest_ts) FROM raw_rows)

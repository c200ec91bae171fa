-- uses: stream_violation_rollup
SELECT ts, total AS event_count FROM stream_violation_rollup

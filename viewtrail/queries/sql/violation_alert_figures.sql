-- uses: stream_violation_rollup
-- The violation alert without its message.
SELECT
    sum(total)::BIGINT AS total_events,
    sum(violations)::BIGINT AS total_violations,
    (round(10000 * total_violations / total_events) / 100)::DECIMAL(5, 2) AS violation_rate_pct
FROM stream_violation_rollup
WHERE ts > (SELECT max(ingest_ts) - INTERVAL 10 MINUTE FROM raw_rows)
HAVING 100 * total_violations > 2 * total_events

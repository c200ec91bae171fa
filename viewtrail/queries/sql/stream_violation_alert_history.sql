-- uses: raw_rows
SELECT
    window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS total_events,
    count(*) FILTER (is_malformed) AS total_violations,
    (round(10000 * total_violations / total_events) / 100)::DECIMAL(5, 2) AS violation_rate_pct
FROM (
    SELECT
        is_malformed,
        time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM raw_rows
    WHERE event_ts IS NOT NULL
)
GROUP BY window_start
HAVING 100 * total_violations > 2 * total_events

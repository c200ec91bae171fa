-- uses: raw_rows
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_ts) AS ts,
    count(*) AS total,
    count(*) FILTER (is_malformed) AS violations
FROM raw_rows
WHERE event_ts IS NOT NULL
GROUP BY ts

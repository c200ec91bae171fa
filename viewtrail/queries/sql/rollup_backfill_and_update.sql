-- uses: arrivals
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_ts) AS ts,
    count(*) AS total,
    count(*) FILTER (NOT from_bus) AS backfilled,
    count(*) FILTER (is_malformed) AS violations
FROM arrivals
WHERE event_ts IS NOT NULL
GROUP BY ts

-- uses: arrivals
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_ts) AS ts,
    count(*) AS bronze_rows,
    count(event_ts) AS hot_events,
    count(event_ts) FILTER (is_malformed) AS hot_violations
FROM arrivals
WHERE from_bus
GROUP BY ts

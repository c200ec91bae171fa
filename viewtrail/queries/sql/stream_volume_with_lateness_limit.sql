-- uses: raw_rows
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_ts) AS ts,
    count(*) FILTER (ingest_ts <= event_ts + INTERVAL 4 HOUR) AS accepted_count,
    count(*) - accepted_count AS too_late_count
FROM raw_rows
WHERE event_ts IS NOT NULL
GROUP BY ts

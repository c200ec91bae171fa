-- uses: raw_rows
SELECT
    ingest_ts::DATE AS arrival_date,
    count(*) AS event_count,
    count(*) FILTER (delay >= 3600) AS late_count,
    (round(10000 * late_count / event_count) / 100)::DECIMAL(5, 2) AS late_pct,
    max(delay) AS max_delay_seconds
FROM (
    SELECT
        ingest_ts,
        date_diff('second', date_trunc('second', event_ts), date_trunc('second', ingest_ts))
            AS delay
    FROM raw_rows
    WHERE event_ts IS NOT NULL
)
GROUP BY arrival_date

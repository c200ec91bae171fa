-- uses: raw_rows
SELECT date_trunc('minute', event_ts) AS ts, count(*) AS event_count
FROM raw_rows
WHERE event_ts > (SELECT max(ingest_ts) - INTERVAL 1 HOUR FROM raw_rows)
GROUP BY ts

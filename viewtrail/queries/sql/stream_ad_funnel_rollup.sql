-- uses: raw_rows
SELECT event_type, time_bucket(INTERVAL 5 MINUTE, event_ts) AS ts, count(*) AS event_count
FROM raw_rows
WHERE event_ts IS NOT NULL AND event_type IN ('ad_impression', 'ad_click', 'conversion')
GROUP BY ALL

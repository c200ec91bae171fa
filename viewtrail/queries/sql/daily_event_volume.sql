-- uses: raw_rows
SELECT event_ts::DATE AS event_date, count(*) AS event_count
FROM raw_rows
WHERE event_ts IS NOT NULL
GROUP BY event_date

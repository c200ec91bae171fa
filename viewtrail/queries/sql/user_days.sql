-- uses: raw_rows
-- The daily activity of users, with exact session counts.
SELECT
    user_id,
    event_ts::DATE::TIMESTAMP AS ts,
    count(DISTINCT nullif(session_id, '')) AS session_count,
    count(*) AS event_count
FROM raw_rows
WHERE event_ts IS NOT NULL
GROUP BY ALL

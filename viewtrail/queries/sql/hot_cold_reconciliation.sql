-- uses: clean_rows
SELECT
    event_date,
    count(event_date) FILTER (NOT is_kept) AS hot_events,
    count(*) FILTER (validation_status <> 'PASS') AS dead_letter_rows,
    count(*) FILTER (validation_status = 'PASS') - count(*) FILTER (is_kept) AS duplicate_rows,
    count(*) FILTER (is_kept) AS clean_events
FROM (
    SELECT event_ts::DATE AS event_date, validation_status, false AS is_kept FROM raw_rows
    UNION ALL
    SELECT event_ts::DATE, NULL, true FROM clean_rows
)
GROUP BY event_date

-- uses: raw_rows
SELECT
    count(*) AS rows_in,
    count(DISTINCT event_id) AS rows_out,
    rows_in - rows_out AS duplicates_removed,
    (round(10000 * duplicates_removed / nullif(rows_in, 0)) / 100)::DECIMAL(5, 2)
        AS dedup_rate_pct,
    coalesce(dedup_rate_pct BETWEEN 1 AND 3, false) AS within_band
FROM raw_rows
WHERE validation_status = 'PASS'

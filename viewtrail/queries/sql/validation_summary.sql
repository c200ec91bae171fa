-- uses: raw_rows
SELECT
    validation_status,
    row_count,
    (sum(row_count) OVER ())::BIGINT AS input_rows,
    (sum(if(validation_status = 'PASS', 0, row_count)) OVER ())::BIGINT AS dead_letter_rows,
    (round(10000 * dead_letter_rows / input_rows) / 100)::DECIMAL(5, 2) AS violation_pct
FROM (SELECT validation_status, count(*) AS row_count FROM raw_rows GROUP BY ALL)

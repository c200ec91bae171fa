-- uses: raw_rows
SELECT
    count(*) AS total,
    count(*) - count(nullif(user_id, '')) AS null_user,
    count(*) - count(nullif(event_type, '')) AS null_event_type,
    count(*) - count(event_ts) AS bad_timestamp,
    null_user + null_event_type + bad_timestamp AS violation_total,
    (round(100000 * violation_total / nullif(total, 0)) / 1000)::DECIMAL(6, 3)
        AS violation_rate_pct,
    count(DISTINCT [event_id]) FILTER (copies > 1) AS duplicate_event_ids,
    count(*) FILTER (copies > 1) AS total_duplicate_rows,
    (round(10000 * duplicate_event_ids / nullif(total, 0)) / 100)::DECIMAL(5, 2)
        AS duplicate_rate_pct
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM raw_rows)

-- uses: load_fact_sessions
SELECT
    device_type,
    count(*) AS sessions,
    trunc(avg(duration_seconds))::INT AS avg_duration_sec,
    (round(avg(10000 * is_bounce)) / 100)::DECIMAL(5, 2) AS bounce_pct
FROM load_fact_sessions
GROUP BY device_type

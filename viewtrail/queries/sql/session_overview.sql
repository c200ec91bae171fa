-- uses: load_fact_sessions
SELECT
    count(*) AS total_sessions,
    count(*) FILTER (event_count = 1) AS bounce_sessions,
    (round(avg(1000 * is_bounce)) / 10)::DECIMAL(4, 1) AS bounce_rate_pct,
    (round(avg(10 * duration_seconds)) / 10)::DECIMAL(18, 1) AS avg_duration_sec,
    (round(avg(10 * event_count)) / 10)::DECIMAL(18, 1) AS avg_events
FROM load_fact_sessions

-- uses: load_fact_sessions
SELECT
    session_date AS activity_date,
    count(DISTINCT user_id) AS dau,
    count(*) AS total_sessions,
    sum(is_bounce)::BIGINT AS bounce_sessions,
    (round(avg(10000 * is_bounce)) / 100)::DECIMAL(5, 2) AS bounce_rate_pct
FROM load_fact_sessions
GROUP BY session_date

-- uses: load_fact_sessions, load_dim_date
SELECT
    day_of_week_num, session_hour, is_weekend,
    count(*) AS sessions,
    count(DISTINCT user_id) AS users,
    sum(content_plays)::BIGINT AS content_plays,
    trunc(avg(duration_seconds))::INT AS avg_duration_sec
FROM load_fact_sessions
JOIN load_dim_date ON calendar_date = session_date
GROUP BY ALL

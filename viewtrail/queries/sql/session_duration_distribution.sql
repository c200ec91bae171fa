-- uses: load_fact_sessions
SELECT
    CASE
        WHEN duration_seconds < 60 THEN '01: 0-1 min'
        WHEN duration_seconds < 300 THEN '02: 1-5 min'
        WHEN duration_seconds < 900 THEN '03: 5-15 min'
        WHEN duration_seconds < 1800 THEN '04: 15-30 min'
        WHEN duration_seconds < 3600 THEN '05: 30-60 min'
        ELSE '06: 60+ min'
    END AS duration_bucket,
    count(*) AS session_count,
    trunc(avg(duration_seconds))::INT AS avg_duration_in_bucket,
    count(DISTINCT user_id) AS unique_users
FROM load_fact_sessions
GROUP BY ALL

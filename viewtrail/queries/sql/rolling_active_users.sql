-- uses: load_fact_sessions
SELECT activity_date, count(*) AS sessions_7d, count(DISTINCT user_id) AS active_users_7d
FROM (
    SELECT user_id, session_date + unnest(range(7))::INT AS activity_date FROM load_fact_sessions
)
WHERE activity_date IN (SELECT session_date FROM load_fact_sessions)
GROUP BY activity_date

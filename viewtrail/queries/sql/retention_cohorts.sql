-- uses: load_fact_sessions
SELECT *, (round(10000 * active_users / cohort_users) / 100)::DECIMAL(5, 2) AS retention_pct
FROM (
    SELECT
        cohort_date,
        (session_date - cohort_date)::INT AS day_offset,
        count(DISTINCT user_id) AS active_users,
        cohort_users
    FROM load_fact_sessions
    JOIN (
        SELECT
            user_id,
            min(session_date) AS cohort_date,
            count(*) OVER (PARTITION BY min(session_date)) AS cohort_users
        FROM load_fact_sessions
        GROUP BY user_id
    ) USING (user_id)
    GROUP BY ALL
)

-- uses: load_fact_sessions, user_rows
SELECT
    behavioral_archetype, subscription_tier,
    count(DISTINCT user_id) AS users,
    count(*) AS total_sessions,
    trunc(avg(duration_seconds))::INT AS avg_session_duration_sec,
    (round(avg(10 * event_count)) / 10)::DECIMAL(18, 1) AS avg_events_per_session,
    (round(avg(100 * content_plays)) / 100)::DECIMAL(18, 2) AS avg_content_plays,
    (round(avg(10000 * is_bounce)) / 100)::DECIMAL(5, 2) AS bounce_rate_pct
FROM load_fact_sessions
JOIN user_rows USING (user_id)
GROUP BY ALL

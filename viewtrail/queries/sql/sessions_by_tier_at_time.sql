-- uses: load_fact_sessions, tier_versions
SELECT
    session_date, subscription_tier,
    count(*) AS sessions,
    count(DISTINCT s.user_id) AS users,
    sum(content_plays)::BIGINT AS content_plays,
    sum(duration_seconds)::BIGINT AS total_duration_seconds
FROM load_fact_sessions s
ASOF LEFT JOIN tier_versions v ON s.user_id = v.user_id AND s.session_start >= v.valid_from
GROUP BY ALL

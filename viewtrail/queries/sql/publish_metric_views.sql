-- uses: daily_active_users, session_duration_distribution, funnel_conversion
-- uses: content_completion, campaign_attribution, user_engagement_by_archetype
WITH published (view_name, row_count, covered) AS (
    SELECT 'vw_daily_active_users', count(*), sum(total_sessions) FROM daily_active_users
    UNION ALL
    SELECT 'vw_session_duration_distribution', count(*), sum(session_count)
    FROM session_duration_distribution
    UNION ALL
    SELECT 'vw_funnel_conversion', count(*), sum(total_sessions) FROM funnel_conversion
    UNION ALL
    SELECT 'vw_content_completion', count(*), sum(total_interactions) FROM content_completion
    UNION ALL
    SELECT 'vw_campaign_attribution', count(*), sum(impressions) FROM campaign_attribution
    UNION ALL
    SELECT 'vw_user_engagement_by_archetype', count(*), sum(total_sessions)
    FROM user_engagement_by_archetype
)
SELECT *, if(rows_covered = fact_rows, 'PASS', 'FAIL') AS status
FROM (
    SELECT
        view_name, row_count,
        coalesce(covered, 0)::BIGINT AS rows_covered,
        CASE view_name
            WHEN 'vw_content_completion' THEN (SELECT count(*) FROM load_fact_content_engagement)
            WHEN 'vw_campaign_attribution' THEN (SELECT count(*) FROM load_fact_ad_attribution)
            ELSE (SELECT count(*) FROM load_fact_sessions)
        END AS fact_rows
    FROM published
)

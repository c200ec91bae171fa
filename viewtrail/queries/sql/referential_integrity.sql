-- uses: load_fact_sessions, load_fact_content_engagement, load_fact_ad_attribution
-- uses: user_rows, load_dim_content, load_dim_campaign, load_dim_date, orphan_ad_clicks
SELECT 'sessions_to_users' AS check_name, count(*) AS orphans
FROM load_fact_sessions ANTI JOIN user_rows USING (user_id)
UNION ALL
SELECT 'engagement_to_users', count(*)
FROM load_fact_content_engagement ANTI JOIN user_rows USING (user_id)
UNION ALL
SELECT 'attribution_to_users', count(*)
FROM load_fact_ad_attribution ANTI JOIN user_rows USING (user_id)
UNION ALL
SELECT 'engagement_to_sessions', count(*)
FROM load_fact_content_engagement ANTI JOIN load_fact_sessions USING (session_id)
UNION ALL
SELECT 'attribution_to_sessions', count(*)
FROM load_fact_ad_attribution ANTI JOIN load_fact_sessions USING (session_id)
UNION ALL
SELECT 'engagement_to_content', count(content_id)
FROM load_fact_content_engagement ANTI JOIN load_dim_content USING (content_id)
UNION ALL
SELECT 'attribution_to_campaign', count(*)
FROM load_fact_ad_attribution ANTI JOIN load_dim_campaign USING (campaign_id)
UNION ALL
SELECT 'sessions_to_date', count(*)
FROM load_fact_sessions ANTI JOIN load_dim_date ON session_date = calendar_date
UNION ALL
SELECT 'clicks_to_impressions', count(*) FROM orphan_ad_clicks

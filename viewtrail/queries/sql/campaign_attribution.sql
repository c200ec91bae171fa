-- uses: load_fact_ad_attribution, load_dim_campaign
SELECT
    campaign_id, advertiser_name, campaign_type, budget_tier,
    count(*) AS impressions,
    count(click_event_id) AS clicks,
    count(conversion_event_id) AS conversions,
    (round(10000 * clicks / impressions) / 100)::DECIMAL(5, 2) AS click_through_rate_pct,
    (round(10000 * conversions / nullif(clicks, 0)) / 100)::DECIMAL(5, 2) AS conversion_rate_pct,
    sum(conversion_value)::DECIMAL(18, 2) AS total_conversion_value,
    trunc(avg(time_to_click_seconds))::INT AS avg_time_to_click_sec,
    trunc(avg(time_to_conversion_seconds))::INT AS avg_time_to_conv_sec
FROM load_fact_ad_attribution
JOIN load_dim_campaign USING (campaign_id)
GROUP BY campaign_id, advertiser_name, campaign_type, budget_tier

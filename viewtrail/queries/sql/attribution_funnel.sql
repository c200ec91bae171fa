-- uses: load_fact_ad_attribution
SELECT
    count(*) AS impressions,
    count(click_event_id) AS impressions_with_click,
    count(conversion_event_id) AS clicks_with_conversion,
    count(impression_event_id || click_event_id || conversion_event_id) AS full_chains,
    avg(time_to_click_seconds) AS avg_time_to_click_sec,
    avg(time_to_conversion_seconds) AS avg_time_to_conversion_sec
FROM load_fact_ad_attribution

-- uses: feed_health_report
SELECT
    count(*) AS total_events,
    min(event_ts) AS min_ts,
    max(event_ts) AS max_ts,
    (SELECT duplicate_event_ids FROM feed_health_report) AS duplicate_event_count,
    count(*) FILTER (is_malformed) AS malformed_count,
    count(*) FILTER (event_type = 'ad_impression') AS ad_impressions,
    count(*) FILTER (event_type = 'ad_click') AS ad_clicks,
    count(*) FILTER (event_type = 'conversion') AS conversions,
    coalesce(round(10000 * ad_clicks / nullif(ad_impressions, 0)) / 100, 0)::DECIMAL(18, 2)
        AS click_through_rate_pct,
    coalesce(round(10000 * conversions / nullif(ad_clicks, 0)) / 100, 0)::DECIMAL(18, 2)
        AS conversion_rate_pct
FROM raw_rows

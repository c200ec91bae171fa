-- uses: load_fact_sessions, load_fact_content_engagement, load_fact_ad_attribution, user_rows
SELECT unnest(map_keys(checks)) AS check_name, unnest(map_values(checks)) AS violations
FROM (
    SELECT MAP {
        'negative_duration': count(*) FILTER (duration_seconds < 0),
        'bounce_event_mismatch': count(*) FILTER (is_bounce = 1 AND event_count <> 1),
        'orphan_user_sessions': count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_rows)),
        'repeated_session_id': count(DISTINCT session_id) FILTER (copies > 1)
    } AS checks
    FROM (SELECT *, count(*) OVER (PARTITION BY session_id) AS copies FROM load_fact_sessions)
    UNION ALL
    SELECT MAP {
        'completion_rate_out_of_range': count(*) FILTER (completion_rate NOT BETWEEN 0 AND 1),
        'null_content_id': count(*) - count(content_id),
        'orphan_content_id':
            count(*) - count(*) FILTER (content_id IN (SELECT content_id FROM content_catalog)),
        'orphan_user_engagement': count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_rows)),
        'repeated_engagement_id': count(DISTINCT engagement_id) FILTER (copies > 1)
    }
    FROM (
        SELECT *, count(*) OVER (PARTITION BY engagement_id) AS copies
        FROM load_fact_content_engagement
    )
    UNION ALL
    SELECT MAP {
        'negative_time_to_click': count(*) FILTER (time_to_click_seconds < 0),
        'negative_time_to_conv': count(*) FILTER (time_to_conversion_seconds < 0),
        'negative_conversion_value': count(*) FILTER (conversion_value < 0),
        'null_campaign_id': count(*) - count(campaign_id),
        'orphan_user_attribution': count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_rows)),
        'repeated_attribution_id': count(DISTINCT attribution_id) FILTER (copies > 1)
    }
    FROM (
        SELECT *, count(*) OVER (PARTITION BY attribution_id) AS copies
        FROM load_fact_ad_attribution
    )
)

-- uses: load_fact_sessions, load_fact_content_engagement, load_fact_ad_attribution
-- uses: user_rows, load_dim_content, load_dim_campaign, load_dim_date, session_summaries
SELECT *
FROM (
    VALUES
    (1, 'bronze_events', (SELECT count(*) FROM raw_rows)),
    (2, 'dead_letter_events', (SELECT count(*) FROM raw_rows WHERE validation_status <> 'PASS')),
    (
        3, 'silver_validated_events',
        (SELECT count(*) FROM raw_rows WHERE validation_status = 'PASS')
    ),
    (4, 'silver_deduped_events', (SELECT count(*) FROM clean_rows)),
    (5, 'silver_sessions', (SELECT count(*) FROM session_summaries WHERE session_rule = 'flat')),
    (6, 'fact_sessions', (SELECT count(*) FROM load_fact_sessions)),
    (7, 'fact_content_engagement', (SELECT count(*) FROM load_fact_content_engagement)),
    (8, 'fact_ad_attribution', (SELECT count(*) FROM load_fact_ad_attribution)),
    (9, 'dim_users', (SELECT count(*) FROM user_rows)),
    (10, 'dim_content', (SELECT count(*) FROM load_dim_content)),
    (11, 'dim_campaign', (SELECT count(*) FROM load_dim_campaign)),
    (12, 'dim_date', (SELECT count(*) FROM load_dim_date))
) AS counts (layer_order, layer, row_count)

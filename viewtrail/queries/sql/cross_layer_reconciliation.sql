-- uses: load_fact_sessions, load_fact_content_engagement, load_fact_ad_attribution
SELECT *, if(source_count = target_count, 'PASS', 'FAIL') AS status
FROM (
    VALUES
    (
        'bronze_split',
        (SELECT count(*) FROM bronze_events),
        (SELECT count(validation_status) FROM raw_rows)
    ),
    (
        'dedup_grain',
        (SELECT count(DISTINCT event_id) FROM raw_rows WHERE validation_status = 'PASS'),
        (SELECT count(*) FROM clean_rows)
    ),
    (
        'event_conservation',
        (SELECT count(*) FROM clean_rows),
        (SELECT coalesce(sum(event_count), 0)::BIGINT FROM load_fact_sessions)
    ),
    (
        'session_grain',
        (SELECT count(DISTINCT computed_session_id_aware) FROM sessionize_aware_events),
        (SELECT count(*) FROM load_fact_sessions)
    ),
    (
        'engagement_grain',
        (
            SELECT count(*) FROM clean_rows
            WHERE event_type IN ('content_play', 'content_complete', 'content_abandon')
        ),
        (SELECT count(*) FROM load_fact_content_engagement)
    ),
    (
        'attribution_grain',
        (SELECT count(*) FROM clean_rows WHERE event_type = 'ad_impression'),
        (SELECT count(*) FROM load_fact_ad_attribution)
    )
) AS checks (check_name, source_count, target_count)

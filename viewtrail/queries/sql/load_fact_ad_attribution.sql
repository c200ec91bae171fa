-- uses: chain_rows, sessionize_aware_events
SELECT
    impression_event_id AS attribution_id,
    c.user_id,
    computed_session_id_aware AS session_id,
    campaign_id, advertiser_id, impression_event_id, click_event_id, conversion_event_id,
    impression_timestamp, click_timestamp, conversion_timestamp,
    TRY_CAST(date_diff(
        'second', date_trunc('second', impression_timestamp), date_trunc('second', click_timestamp)
    ) AS INT) AS time_to_click_seconds,
    TRY_CAST(date_diff(
        'second', date_trunc('second', click_timestamp), date_trunc('second', conversion_timestamp)
    ) AS INT) AS time_to_conversion_seconds,
    conversion_value,
    impression_timestamp::DATE AS attribution_date
FROM chain_rows c
JOIN sessionize_aware_events s ON s.event_id = c.impression_event_id

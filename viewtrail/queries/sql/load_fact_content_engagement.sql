-- uses: sessionize_aware_events
SELECT
    event_id AS engagement_id,
    user_id,
    computed_session_id_aware AS session_id,
    payload ->> 'content_id' AS content_id,
    event_type,
    event_ts AS play_timestamp,
    TRY_CAST(trunc(TRY_CAST(
        CASE event_type
            WHEN 'content_complete' THEN payload ->> 'watch_duration_seconds'
            WHEN 'content_abandon' THEN payload ->> 'position_seconds'
        END AS DOUBLE
    )) AS INT) AS watch_duration_seconds,
    TRY_CAST(trunc(TRY_CAST(payload ->> 'content_duration_seconds' AS DOUBLE)) AS INT)
        AS content_duration_seconds,
    TRY_CAST(if(
        watch_duration_seconds IS NOT NULL AND content_duration_seconds > 0,
        least(1, round(100::BIGINT * watch_duration_seconds / content_duration_seconds) / 100),
        NULL
    ) AS DECIMAL(5, 2)) AS completion_rate,
    (event_type = 'content_complete')::INT AS is_completed,
    (event_type = 'content_abandon')::INT AS is_abandoned,
    payload ->> 'content_quality' AS content_quality,
    event_ts::DATE AS engagement_date
FROM sessionize_aware_events
JOIN (SELECT event_id, payload FROM clean_rows) USING (event_id)
WHERE event_type IN ('content_play', 'content_complete', 'content_abandon')

-- uses: sessionize_aware_events
SELECT
    computed_session_id_aware AS session_id,
    user_id,
    min(device_type) AS device_type,
    min(app_version) AS app_version,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    date_diff('second', date_trunc('second', session_start), date_trunc('second', session_end))::INT
        AS duration_seconds,
    count(*)::INT AS event_count,
    count_if(event_type = 'content_play')::INT AS content_plays,
    count_if(event_type = 'content_complete')::INT AS content_completes,
    count_if(event_type = 'content_abandon')::INT AS content_abandons,
    count_if(event_type = 'search')::INT AS searches,
    count_if(event_type = 'ad_impression')::INT AS ad_impressions,
    count_if(event_type = 'ad_click')::INT AS ad_clicks,
    count_if(event_type = 'conversion')::INT AS conversions,
    session_start::DATE AS session_date,
    hour(session_start)::INT AS session_hour,
    (event_count = 1)::INT AS is_bounce
FROM sessionize_aware_events
JOIN (SELECT event_id, device_type, app_version FROM clean_rows) USING (event_id)
GROUP BY computed_session_id_aware, user_id

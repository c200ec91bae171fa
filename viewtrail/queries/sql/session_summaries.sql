-- uses: sessionize_flat_events, sessionize_aware_events
SELECT
    session_rule, user_id, session_number, session_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    date_diff('second', date_trunc('second', session_start), date_trunc('second', session_end))
        AS duration_seconds,
    count(*) AS event_count,
    count(DISTINCT event_type) AS distinct_event_types
FROM (
    SELECT
        'flat' AS session_rule, user_id, session_number, computed_session_id AS session_id,
        event_type, event_ts
    FROM sessionize_flat_events
    UNION ALL
    SELECT 'aware', user_id, session_number_aware, computed_session_id_aware, event_type, event_ts
    FROM sessionize_aware_events
)
GROUP BY session_rule, user_id, session_number, session_id

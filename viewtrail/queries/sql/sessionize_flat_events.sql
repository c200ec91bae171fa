-- uses: gapped_rows
SELECT
    event_id, user_id, event_type, event_ts, gap_seconds,
    if(gap_seconds <= 1800, 0, 1) AS is_new_session,
    (sum(is_new_session) OVER (PARTITION BY user_id ORDER BY event_ts, event_id))::BIGINT
        AS session_number,
    md5(user_id || '_' || session_number) AS computed_session_id
FROM gapped_rows

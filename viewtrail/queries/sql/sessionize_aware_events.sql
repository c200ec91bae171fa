-- uses: gapped_rows
SELECT
    event_id, user_id, event_type, event_ts, gap_seconds, is_content_continuation,
    if(is_content_continuation, 3600, 1800) AS effective_timeout,
    if(gap_seconds <= effective_timeout, 0, 1) AS is_new_session_aware,
    (sum(is_new_session_aware) OVER (PARTITION BY user_id ORDER BY event_ts, event_id))::BIGINT
        AS session_number_aware,
    md5(user_id || '_aware_' || session_number_aware) AS computed_session_id_aware
FROM gapped_rows

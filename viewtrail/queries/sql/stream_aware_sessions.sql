-- uses: load_fact_sessions
SELECT
    user_id, session_start, session_end,
    duration_seconds::BIGINT AS duration_seconds,
    event_count::BIGINT AS event_count,
    content_plays::BIGINT AS content_plays
FROM load_fact_sessions

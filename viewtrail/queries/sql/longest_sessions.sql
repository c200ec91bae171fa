-- uses: session_summaries
SELECT
    (row_number() OVER (ORDER BY duration_seconds DESC, user_id, session_start))::INT
        AS session_rank,
    user_id, session_id, session_start, session_end, duration_seconds, event_count
FROM session_summaries
WHERE session_rule = 'flat'
QUALIFY session_rank <= 10

-- uses: session_summaries
SELECT * EXCLUDE (place), if(sessions_saved > 0 AND place <= 10, place, NULL)::INT AS top_rank
FROM (
    SELECT
        user_id,
        count(*) FILTER (session_rule = 'flat') AS basic_session_count,
        count(*) FILTER (session_rule = 'aware') AS aware_session_count,
        basic_session_count - aware_session_count AS sessions_saved,
        row_number() OVER (ORDER BY sessions_saved DESC, user_id) AS place
    FROM session_summaries
    GROUP BY user_id
)

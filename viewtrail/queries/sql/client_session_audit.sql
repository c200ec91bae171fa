-- uses: clean_rows
SELECT
    session_id,
    count(*) AS event_count,
    first(event_type ORDER BY event_ts, event_id) = 'page_view' AS opens_with_page_view,
    count(*) FILTER (event_type = 'content_play')
        - count(*) FILTER (event_type IN ('content_complete', 'content_abandon')) AS play_balance,
    count(*) FILTER (event_type = 'content_pause')
        - count(*) FILTER (event_type = 'content_resume') AS pause_balance
FROM clean_rows
WHERE session_id <> ''
GROUP BY session_id

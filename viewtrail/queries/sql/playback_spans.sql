-- uses: clean_rows
SELECT
    event_id AS play_event_id, user_id, content_id, event_ts AS started_at,
    CASE next_type
        WHEN 'content_complete' THEN 'completed'
        WHEN 'content_abandon' THEN 'abandoned'
        ELSE 'open'
    END AS outcome,
    if(outcome = 'open', NULL, next_id) AS end_event_id,
    if(outcome = 'open', NULL, date_diff('second', date_trunc('second', event_ts), next_second))
        AS elapsed_seconds
FROM (
    SELECT
        *,
        lead(event_id) OVER title AS next_id,
        lead(event_type) OVER title AS next_type,
        lead(date_trunc('second', event_ts)) OVER title AS next_second
    FROM (SELECT *, payload ->> 'content_id' AS content_id FROM clean_rows)
    WHERE event_type IN ('content_play', 'content_complete', 'content_abandon')
        AND content_id IS NOT NULL
    WINDOW title AS (PARTITION BY user_id, content_id ORDER BY event_ts, event_id)
)
WHERE event_type = 'content_play'

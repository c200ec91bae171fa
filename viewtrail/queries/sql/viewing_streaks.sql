-- uses: gapped_rows
SELECT
    user_id, viewing_streak_number,
    min(event_ts) AS streak_start,
    max(event_ts) AS streak_end,
    date_diff('second', date_trunc('second', streak_start), date_trunc('second', streak_end))
        AS streak_duration_seconds,
    count(*) AS content_events,
    count(DISTINCT event_type) AS distinct_content_types,
    count(*) FILTER (event_type = 'content_play') AS titles_played,
    count(*) FILTER (event_type = 'content_complete') AS titles_completed,
    count(*) FILTER (event_type = 'content_abandon') AS titles_abandoned,
    if(titles_played = 0, 0, least(100, round(1000 * titles_completed / titles_played) / 10))
        ::DECIMAL(4, 1) AS completion_rate
FROM (
    SELECT
        *,
        (
            sum(if(is_content_continuation AND gap_seconds <= 900, 0, 1))
                OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
        )::BIGINT AS viewing_streak_number
    FROM gapped_rows
    WHERE starts_with(event_type, 'content_')
)
GROUP BY user_id, viewing_streak_number

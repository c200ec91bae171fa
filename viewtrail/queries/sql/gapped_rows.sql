-- uses: clean_rows
-- The clean events, each compared with its user's previous one.
SELECT
    *,
    date_diff(
        'second',
        date_trunc('second', lag(event_ts) OVER timeline),
        date_trunc('second', event_ts)
    ) AS gap_seconds,
    starts_with(event_type, 'content_')
        AND starts_with(lag(event_type, 1, '') OVER timeline, 'content_')
        AS is_content_continuation
FROM clean_rows
WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)

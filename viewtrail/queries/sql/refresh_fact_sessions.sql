-- uses: merged_rows, load_fact_sessions
SELECT
    fresh.*,
    CASE
        WHEN earlier.session_id IS NULL THEN 'inserted'
        WHEN (earlier.session_start, earlier.session_end, earlier.event_count)
            = (fresh.session_start, fresh.session_end, fresh.event_count) THEN 'kept'
        ELSE 'updated'
    END AS refresh_action
FROM (
    SELECT
        md5(user_id || '_aware_' || number) AS session_id,
        user_id,
        min(event_ts) AS session_start,
        max(event_ts) AS session_end,
        date_diff('second', min(whole_ts), max(whole_ts))::INT AS duration_seconds,
        count(*)::INT AS event_count,
        (count(*) = 1)::INT AS is_bounce
    FROM (
        SELECT
            *,
            sum(if(gap <= if(watching AND was_watching, 3600, 1800), 0, 1))
                OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS number
        FROM (
            SELECT
                *,
                date_trunc('second', event_ts) AS whole_ts,
                starts_with(event_type, 'content_') AS watching,
                date_diff('second', lag(whole_ts) OVER timeline, whole_ts) AS gap,
                lag(watching) OVER timeline AS was_watching
            FROM merged_rows
            WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)
        )
    )
    GROUP BY user_id, number
) fresh
LEFT JOIN load_fact_sessions earlier ON earlier.session_id = fresh.session_id

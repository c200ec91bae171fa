-- uses: gapped_rows
-- The exact part of the timeout sensitivity: everything but the quartiles.
SELECT
    timeout_minutes,
    count(size) AS total_sessions,
    count(*) FILTER (size = 1) AS single_event_sessions,
    coalesce(round(avg(10 * duration)) / 10, 0)::DECIMAL(18, 1) AS avg_duration_sec,
    coalesce(round(avg(10 * size)) / 10, 0)::DECIMAL(18, 1) AS avg_events_per_session,
    (round(1000 * single_event_sessions / greatest(total_sessions, 1)) / 10)::DECIMAL(4, 1)
        AS bounce_rate_pct,
    (round(10 * total_sessions / greatest(count(DISTINCT user_id), 1)) / 10)::DECIMAL(18, 1)
        AS sessions_per_user
FROM (VALUES (15), (30), (60)) AS timeouts (timeout_minutes)
LEFT JOIN (
    SELECT
        timeout_minutes, user_id, count(*) AS size,
        date_diff('second', min(whole_ts), max(whole_ts)) AS duration
    FROM (
        SELECT
            *,
            date_trunc('second', event_ts) AS whole_ts,
            sum(if(gap_seconds <= timeout_minutes * 60, 0, 1))
                OVER (PARTITION BY timeout_minutes, user_id ORDER BY event_ts, event_id) AS number
        FROM (SELECT *, unnest([15, 30, 60]) AS timeout_minutes FROM gapped_rows)
    )
    GROUP BY timeout_minutes, user_id, number
) USING (timeout_minutes)
GROUP BY timeout_minutes

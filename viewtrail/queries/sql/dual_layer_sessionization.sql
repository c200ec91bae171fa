-- uses: session_rule_comparison, viewing_streaks
SELECT
    *,
    (round(1000 * binge_streaks / greatest(streaks, 1)) / 10)::DECIMAL(4, 1) AS binge_rate_pct
FROM (
    SELECT
        (SELECT count(*) FROM clean_rows) AS input_events,
        count(*) FILTER (is_flat) AS flat_sessions,
        count(*) FILTER (NOT is_flat) AS aware_sessions,
        flat_sessions - aware_sessions AS splits_prevented,
        (round(10000 * splits_prevented / nullif(flat_sessions, 0)) / 100)::DECIMAL(5, 2)
            AS reduction_pct,
        (SELECT count(*) FROM session_rule_comparison WHERE sessions_saved > 0) AS users_affected,
        (round(avg(10 * event_count) FILTER (is_flat)) / 10)::DECIMAL(18, 1) AS avg_events_flat,
        (round(avg(10 * duration_seconds) FILTER (is_flat)) / 10)::DECIMAL(18, 1)
            AS avg_duration_flat_sec,
        (round(avg(10 * duration_seconds) FILTER (NOT is_flat)) / 10)::DECIMAL(18, 1)
            AS avg_duration_aware_sec,
        (SELECT count(*) FROM viewing_streaks) AS streaks,
        (SELECT count(*) FROM viewing_streaks WHERE titles_played >= 3) AS binge_streaks
    FROM (SELECT *, session_rule = 'flat' AS is_flat FROM session_summaries)
)

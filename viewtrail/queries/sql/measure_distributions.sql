-- uses: session_summaries, viewing_streaks, load_fact_content_engagement, chain_rows
SELECT
    measure,
    len(sorted) AS value_count,
    sorted[1] AS min_value,
    sorted[ceil(0.25 * value_count)::BIGINT] AS p25,
    sorted[ceil(0.5 * value_count)::BIGINT] AS p50,
    sorted[ceil(0.75 * value_count)::BIGINT] AS p75,
    sorted[-1] AS max_value,
    list_avg(sorted) AS mean_value
FROM (
    WITH flat AS (SELECT * FROM session_summaries WHERE session_rule = 'flat')
    SELECT measure, list_sort(coalesce(amounts::DOUBLE[], [])) AS sorted
    FROM (
        SELECT 'flat_duration' AS measure, list(duration_seconds) AS amounts FROM flat
        UNION ALL
        SELECT 'flat_events', list(event_count) FROM flat
        UNION ALL
        SELECT 'flat_sessions_per_user', list(n)
        FROM (SELECT count(*) AS n FROM flat GROUP BY user_id)
        UNION ALL
        SELECT 'aware_duration', list(duration_seconds)
        FROM session_summaries WHERE session_rule = 'aware'
        UNION ALL
        SELECT 'streak_duration', list(streak_duration_seconds) FROM viewing_streaks
        UNION ALL
        SELECT 'streak_plays', list(titles_played) FROM viewing_streaks
        UNION ALL
        SELECT 'streak_completion', list(completion_rate) FROM viewing_streaks
        UNION ALL
        SELECT 'engagement_completion', list(completion_rate)
        FROM load_fact_content_engagement WHERE completion_rate IS NOT NULL
        UNION ALL
        SELECT 'conversion_value', list(conversion_value)
        FROM chain_rows WHERE conversion_value IS NOT NULL
    )
)

-- uses: load_fact_sessions
SELECT
    * EXCLUDE (n),
    (round(10000 * sessions_with_search / n) / 100)::DECIMAL(5, 2) AS search_rate_pct,
    (round(10000 * sessions_with_play / n) / 100)::DECIMAL(5, 2) AS play_rate_pct,
    (round(10000 * sessions_with_complete / n) / 100)::DECIMAL(5, 2) AS complete_rate_pct,
    (round(10000 * sessions_with_conversion / n) / 100)::DECIMAL(5, 2) AS conversion_rate_pct
FROM (
    SELECT
        count(*) AS total_sessions,
        nullif(count(*), 0) AS n,
        count(*) FILTER (searches > 0) AS sessions_with_search,
        count(*) FILTER (content_plays > 0) AS sessions_with_play,
        count(*) FILTER (content_completes > 0) AS sessions_with_complete,
        count(*) FILTER (conversions > 0) AS sessions_with_conversion
    FROM load_fact_sessions
)

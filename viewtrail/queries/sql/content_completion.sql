-- uses: load_fact_content_engagement, load_dim_content
SELECT
    genre, content_tier,
    count(*) AS total_interactions,
    count(*) FILTER (event_type = 'content_complete') AS completed,
    count(*) FILTER (event_type = 'content_abandon') AS abandoned,
    count(*) FILTER (event_type = 'content_play') AS plays_only,
    (round(avg((100 * completion_rate)::INT)) / 100)::DECIMAL(5, 2) AS avg_completion_rate,
    trunc(avg(watch_duration_seconds))::INT AS avg_watch_duration_sec
FROM load_fact_content_engagement
JOIN load_dim_content USING (content_id)
GROUP BY ALL

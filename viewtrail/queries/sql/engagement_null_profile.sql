-- uses: load_fact_content_engagement
SELECT
    event_type,
    count(*) AS row_count,
    count(content_id) AS with_content_id,
    count(watch_duration_seconds) AS with_watch_duration,
    count(content_duration_seconds) AS with_content_duration,
    count(completion_rate) AS with_completion_rate,
    count(content_quality) AS with_content_quality
FROM load_fact_content_engagement
GROUP BY event_type

-- uses: load_fact_content_engagement, load_dim_content
SELECT
    (row_number() OVER (ORDER BY avg_completion_rate DESC NULLS LAST, genre NULLS LAST))::INT
        AS genre_rank,
    *
FROM (
    SELECT
        genre,
        count(*) AS interactions,
        count(*) FILTER (event_type = 'content_complete') AS completes,
        count(*) FILTER (event_type = 'content_abandon') AS abandons,
        (round(avg((100 * completion_rate)::INT)) / 100)::DECIMAL(5, 2) AS avg_completion_rate
    FROM load_fact_content_engagement
    JOIN load_dim_content USING (content_id)
    GROUP BY genre
)
QUALIFY genre_rank <= 10

SELECT DISTINCT
    content_id, title, genre, content_tier,
    TRY_CAST(duration_seconds AS INT) AS duration_seconds,
    TRY_CAST(release_year AS INT) AS release_year
FROM content_catalog

-- uses: gapped_rows
SELECT
    is_content_continuation,
    list_min([m FOR m IN [1, 5, 15, 30, 60, 240] IF gap_seconds <= 60 * m]) AS up_to_minutes,
    count(*) AS gaps
FROM gapped_rows
WHERE gap_seconds IS NOT NULL
GROUP BY ALL

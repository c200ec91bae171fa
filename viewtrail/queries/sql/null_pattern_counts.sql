-- uses: raw_rows
SELECT
    if(user_id IS NULL, 'null', if(user_id = '', 'empty', 'present')) AS user_state,
    if(event_type IS NULL, 'null', if(event_type = '', 'empty', 'present')) AS type_state,
    count(*) AS row_count,
    is_malformed
FROM raw_rows
GROUP BY ALL

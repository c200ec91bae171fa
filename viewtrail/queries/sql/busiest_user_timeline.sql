-- uses: clean_rows
SELECT
    row_number() OVER (ORDER BY event_ts, event_id) AS event_number,
    event_id, user_id, event_type, device_type, event_ts
FROM clean_rows
WHERE user_id = (
    SELECT user_id FROM clean_rows GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)

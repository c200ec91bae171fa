SELECT
    (row_number() OVER (ORDER BY count(*) DESC, user_id NULLS FIRST))::INT AS user_rank,
    user_id,
    count(*) AS event_count,
    count(DISTINCT nullif(session_id, '')) AS session_count,
    count(DISTINCT nullif(event_type, '')) AS event_types
FROM bronze_events
GROUP BY user_id
QUALIFY user_rank <= 20

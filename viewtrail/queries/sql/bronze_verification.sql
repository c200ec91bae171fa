-- uses: raw_rows
SELECT
    table_name,
    count(present) AS total_rows,
    count(DISTINCT [user_id]) FILTER (present) AS distinct_users,
    count(DISTINCT [session_id]) FILTER (present) AS distinct_sessions,
    count(DISTINCT [event_id]) FILTER (present) AS distinct_event_ids,
    total_rows - distinct_event_ids AS duplicate_rows,
    (round(10000 * duplicate_rows / greatest(total_rows, 1)) / 100)::DECIMAL(5, 2)
        AS duplicate_pct,
    min(event_ts) AS earliest,
    max(event_ts) AS latest,
    count(*) FILTER (event_type = 'content_play') AS content_plays,
    count(content_id) FILTER (event_type = 'content_play') AS plays_with_content_id,
    (round(1000 * plays_with_content_id / greatest(content_plays, 1)) / 10)::DECIMAL(4, 1)
        AS content_id_pct,
    count(DISTINCT content_id) FILTER (event_type = 'content_play') AS distinct_content_ids
FROM (VALUES ('bronze_events'), ('legacy_events')) AS listed (table_name)
LEFT JOIN (
    SELECT
        'bronze_events' AS table_name, true AS present, event_id, user_id, session_id, event_type,
        payload ->> 'content_id' AS content_id, event_ts
    FROM raw_rows
    UNION ALL
    SELECT
        'legacy_events', true, event_id, user_id, session_id, event_type, properties.content_id,
        if(
            regexp_full_match(
                event_timestamp,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)'
            ),
            make_timestamp(epoch_us(TRY_CAST(event_timestamp AS TIMESTAMPTZ))),
            NULL
        )
    FROM legacy_events
) USING (table_name)
GROUP BY table_name

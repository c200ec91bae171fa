-- uses: parsed_messages
-- The rows of both feeds, with their event time, readable payload and validation status.
SELECT
    *,
    if(
        regexp_full_match(
            event_timestamp,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)'
        ),
        make_timestamp(epoch_us(TRY_CAST(event_timestamp AS TIMESTAMPTZ))),
        NULL
    ) AS event_ts,
    if(json_type(if(json_valid(properties), properties, NULL)) = 'OBJECT', properties, NULL)
        AS payload,
    coalesce(user_id, '') = '' OR coalesce(event_type, '') = '' AS is_malformed,
    CASE
        WHEN coalesce(event_id, '') = '' THEN 'FAIL: null event_id'
        WHEN coalesce(user_id, '') = '' THEN 'FAIL: null user_id'
        WHEN coalesce(event_type, '') = '' THEN 'FAIL: null event_type'
        WHEN event_ts IS NULL THEN 'FAIL: invalid timestamp'
        WHEN event_type NOT IN (
            'page_view', 'search', 'content_play', 'content_pause', 'content_resume',
            'content_complete', 'content_abandon', 'ad_impression', 'ad_click', 'conversion',
            'add_to_watchlist', 'subscription_change'
        ) THEN 'FAIL: unknown event_type'
        ELSE 'PASS'
    END AS validation_status
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(ingest_ts)) AS ingest_ts), false AS from_bus
    FROM bronze_events
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, status), true AS from_bus
    FROM parsed_messages
    WHERE status = 'loaded'
)

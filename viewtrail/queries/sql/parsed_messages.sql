-- Every bus message, with the event fields of those that are one JSON object.
SELECT
    message_id,
    if(doc IS NULL, 'corrupt', 'loaded') AS status,
    doc ->> 'event_id' AS event_id,
    doc ->> 'user_id' AS user_id,
    doc ->> 'session_id' AS session_id,
    doc ->> 'event_type' AS event_type,
    doc ->> 'event_timestamp' AS event_timestamp,
    doc ->> 'device_type' AS device_type,
    doc ->> 'app_version' AS app_version,
    doc ->> 'properties' AS properties,
    make_timestamp(epoch_us(enqueued_at)) AS ingest_ts
FROM (
    SELECT *, if(json_type(if(json_valid(body), body, NULL)) = 'OBJECT', body, NULL) AS doc
    FROM event_messages
)

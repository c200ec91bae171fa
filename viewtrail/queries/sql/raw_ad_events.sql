SELECT event_id, user_id, event_type, event_timestamp, properties
FROM bronze_events
WHERE event_type IN ('ad_impression', 'ad_click', 'conversion') AND user_id <> ''

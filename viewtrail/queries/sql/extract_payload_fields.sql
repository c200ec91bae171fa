-- uses: raw_rows
SELECT
    source_table, event_id, event_type,
    payload ->> 'content_id' AS content_id,
    payload ->> 'genre' AS genre,
    payload ->> 'content_quality' AS content_quality,
    payload ->> 'campaign_id' AS campaign_id,
    TRY_CAST(trunc(TRY_CAST(payload ->> 'position_seconds' AS DOUBLE)) AS INT) AS position_seconds,
    TRY_CAST(payload ->> 'conversion_value' AS DECIMAL(10, 2)) AS conversion_value
FROM (
    SELECT 'bronze_events' AS source_table, event_id, event_type, payload FROM raw_rows
    UNION ALL
    SELECT 'legacy_events', event_id, event_type, to_json(properties) FROM legacy_events
)

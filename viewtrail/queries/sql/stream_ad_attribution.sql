-- uses: chain_rows
SELECT
    impression_event_id, user_id, campaign_id, impression_timestamp,
    click_event_id, conversion_event_id, conversion_value
FROM chain_rows
QUALIFY row_number() OVER (
    PARTITION BY impression_event_id
    ORDER BY click_timestamp, click_event_id, conversion_timestamp, conversion_event_id
) = 1

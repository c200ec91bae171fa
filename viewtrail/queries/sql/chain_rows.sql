-- uses: clean_rows
-- Every impression with its clicks and their conversions.
SELECT
    i.event_id AS impression_event_id,
    c.event_id AS click_event_id,
    v.event_id AS conversion_event_id,
    i.user_id,
    i.payload ->> 'campaign_id' AS campaign_id,
    i.payload ->> 'advertiser_id' AS advertiser_id,
    c.payload ->> 'campaign_id' AS click_campaign_id,
    v.payload ->> 'campaign_id' AS conversion_campaign_id,
    i.event_ts AS impression_timestamp,
    c.event_ts AS click_timestamp,
    v.event_ts AS conversion_timestamp,
    TRY_CAST(v.payload ->> 'conversion_value' AS DECIMAL(10, 2)) AS conversion_value
FROM (SELECT * FROM clean_rows WHERE event_type = 'ad_impression') i
LEFT JOIN (SELECT * FROM clean_rows WHERE event_type = 'ad_click') c
    ON (c.payload ->> 'impression_event_id') = i.event_id
LEFT JOIN (SELECT * FROM clean_rows WHERE event_type = 'conversion') v
    ON (v.payload ->> 'click_event_id') = c.event_id

-- uses: chain_rows
SELECT
    event_id AS click_event_id,
    user_id,
    event_ts AS click_timestamp,
    payload ->> 'impression_event_id' AS impression_event_id,
    (
        SELECT count(*) FROM clean_rows v
        WHERE v.event_type = 'conversion' AND (v.payload ->> 'click_event_id') = c.event_id
    ) AS lost_conversions
FROM clean_rows c
ANTI JOIN chain_rows ON chain_rows.click_event_id = c.event_id
WHERE event_type = 'ad_click'

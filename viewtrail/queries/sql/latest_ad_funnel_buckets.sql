-- uses: stream_ad_funnel_rollup
SELECT * FROM stream_ad_funnel_rollup ORDER BY ts DESC, event_type LIMIT 20

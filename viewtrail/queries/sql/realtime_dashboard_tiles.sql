-- uses: stream_violation_rollup
SELECT tile, label, amount::DECIMAL(20, 2) AS tile_value
FROM (
    SELECT 'volume', strftime(ts, '%Y-%m-%d %H:%M'), total FROM stream_violation_rollup
    UNION ALL
    SELECT 'total_events', NULL, count(*) FROM raw_rows
    UNION ALL
    SELECT 'violation_rate_pct', NULL, round(10000 * sum(violations) / sum(total)) / 100
    FROM stream_violation_rollup
    UNION ALL
    SELECT 'event_types', event_type, count(*) FROM raw_rows GROUP BY event_type
    UNION ALL
    SELECT 'duplicate_ids', NULL, count(*)
    FROM (SELECT event_id FROM raw_rows GROUP BY event_id HAVING count(*) > 1)
    UNION ALL
    (
        SELECT 'top_users', user_id, count(*) FROM raw_rows WHERE user_id <> ''
        GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10
    )
) AS tiles (tile, label, amount)

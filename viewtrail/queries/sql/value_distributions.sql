-- uses: user_rows
SELECT
    column_name, column_value,
    count(*) AS row_count,
    (round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY column_name)) / 10)::DECIMAL(4, 1)
        AS pct
FROM (
    SELECT 'event_type', event_type FROM raw_rows
    UNION ALL SELECT 'app_version', app_version FROM raw_rows
    UNION ALL SELECT 'behavioral_archetype', behavioral_archetype FROM user_rows
    UNION ALL SELECT 'subscription_tier', subscription_tier FROM user_rows
) AS cells (column_name, column_value)
GROUP BY column_name, column_value

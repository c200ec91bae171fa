-- uses: closes
WITH weeks AS (SELECT *, date_trunc('week', price_date)::TIMESTAMP AS week_start FROM closes)
SELECT
    ticker, week_start,
    count(close_price) AS row_count,
    coalesce(avg(close_price), 0) AS avg_close
FROM (
    SELECT
        ticker,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS week_start
    FROM weeks
    GROUP BY ticker
)
LEFT JOIN weeks USING (ticker, week_start)
GROUP BY ALL

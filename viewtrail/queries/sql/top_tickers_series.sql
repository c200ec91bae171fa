-- uses: closes
SELECT
    ticker,
    time_bucket(INTERVAL 90 DAY, price_date, TIMESTAMP '1970-01-05') AS bucket_start,
    avg(close_price) AS avg_close
FROM closes
WHERE ticker IN (
    SELECT ticker FROM ticker_prices WHERE ticker IS NOT NULL
    GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 5
)
GROUP BY ALL

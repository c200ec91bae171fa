-- uses: closes
SELECT
    ticker,
    time_bucket(INTERVAL 30 DAY, price_date, TIMESTAMP '1970-01-05') AS bucket_start,
    count(*) AS row_count,
    avg(close_price) AS avg_close
FROM closes
GROUP BY ALL

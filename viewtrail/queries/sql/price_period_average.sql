-- uses: closes
SELECT
    ticker,
    date_trunc('week', price_date)::TIMESTAMP AS week_start,
    count(*) AS row_count,
    avg(close_price) AS avg_close
FROM closes
WHERE price_date BETWEEN TIMESTAMP '2025-07-01' AND TIMESTAMP '2026-05-28'
GROUP BY ALL

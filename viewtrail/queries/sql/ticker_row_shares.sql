SELECT
    ticker,
    count(*) AS row_count,
    (round(1000 * count(*) / sum(count(*)) OVER ()) / 10)::DECIMAL(4, 1) AS pct
FROM ticker_prices
GROUP BY ticker

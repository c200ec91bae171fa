SELECT ticker, count(*) AS row_count
FROM ticker_prices
WHERE price_date > (SELECT max(price_date) - INTERVAL 240 HOUR FROM ticker_prices)
GROUP BY ticker

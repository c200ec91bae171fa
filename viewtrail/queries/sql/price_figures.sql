-- The statistics of the price table, with an exact count of tickers.
SELECT
    count(*) AS total_rows,
    count(DISTINCT ticker) AS distinct_tickers,
    avg(close_price) FILTER (isfinite(close_price)) AS avg_close,
    max(high_price) FILTER (isfinite(high_price)) AS max_high,
    min(low_price) FILTER (isfinite(low_price)) AS min_low
FROM ticker_prices

SELECT
    ticker,
    (
        row_number() OVER (
            PARTITION BY ticker ORDER BY high_price - low_price DESC, price_date, high_price DESC
        )
    )::INT AS range_rank,
    make_timestamp(epoch_us(price_date)) AS price_date,
    high_price, low_price,
    high_price - low_price AS daily_range
FROM ticker_prices
WHERE ticker IS NOT NULL AND price_date IS NOT NULL AND isfinite(high_price) AND isfinite(low_price)
QUALIFY range_rank <= 10

-- The prices that have a ticker, a date and a finite close.
SELECT ticker, make_timestamp(epoch_us(price_date)) AS price_date, close_price
FROM ticker_prices
WHERE ticker IS NOT NULL AND price_date IS NOT NULL AND isfinite(close_price)

-- uses: weekly_price_series
WITH fitted AS (
    SELECT
        *,
        epoch(week_start) / 604800 AS x,
        avg(avg_close) OVER series + if(
            count(*) OVER series = 1, 0, regr_slope(avg_close, x) OVER series
        ) * (x - avg(x) OVER series) AS baseline
    FROM weekly_price_series
    WINDOW series AS (PARTITION BY ticker)
), fenced AS (
    SELECT
        *,
        avg_close - baseline AS residual,
        quantile_cont(residual, 0.25) OVER series AS q1,
        quantile_cont(residual, 0.75) OVER series AS q3,
        if(q3 - q1 < 1e-9, avg(abs(residual)) OVER series, q3 - q1) AS spread
    FROM fitted
    WINDOW series AS (PARTITION BY ticker)
)
SELECT
    ticker, week_start, avg_close, baseline,
    if(spread < 1e-9, 0, round((residual - least(greatest(residual, q1), q3)) / spread, 4))
        AS score,
    if(abs(score) > 1.5, sign(score), 0)::INT AS anomaly
FROM fenced

-- uses: raw_rows
WITH counted AS (
    SELECT ts, epoch(ts) / 3600 AS x, count(event_ts) AS event_count
    FROM (
        SELECT unnest(generate_series(
            date_trunc('hour', min(ingest_ts)), max(ingest_ts), INTERVAL 1 HOUR
        )) AS ts
        FROM raw_rows
    )
    LEFT JOIN raw_rows ON date_trunc('hour', event_ts) = ts
    GROUP BY ts
), detrended AS (
    SELECT
        *,
        avg(event_count) OVER () + if(count(*) OVER () = 1, 0, regr_slope(event_count, x) OVER ())
            * (x - avg(x) OVER ()) AS trend
    FROM counted
), fitted AS (
    SELECT *, trend + median(event_count - trend) OVER (PARTITION BY hour(ts)) AS expected
    FROM detrended
), fenced AS (
    SELECT
        *,
        event_count - expected AS residual,
        quantile_cont(residual, 0.25) OVER () AS q1,
        quantile_cont(residual, 0.75) OVER () AS q3,
        if(q3 - q1 < 1e-9, avg(abs(residual)) OVER (), q3 - q1) AS spread
    FROM fitted
)
SELECT
    ts, event_count,
    round(expected, 4) AS baseline,
    if(spread < 1e-9, 0, round((residual - least(greatest(residual, q1), q3)) / spread, 4))
        AS score,
    if(abs(score) > 1.5, sign(score), 0)::INT AS anomaly
FROM fenced

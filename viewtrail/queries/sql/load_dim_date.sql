-- uses: raw_rows
SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d::DATE AS calendar_date,
    dayname(d) AS day_of_week,
    isodow(d)::INT AS day_of_week_num,
    (isodow(d) > 5)::INT AS is_weekend,
    week(d)::INT AS week_number,
    monthname(d) AS month_name,
    year(d)::INT AS year_num
FROM (
    SELECT unnest(generate_series(
        date_trunc('month', min(ingest_ts)), last_day(max(ingest_ts)), INTERVAL 1 DAY
    )) AS d
    FROM raw_rows
)

-- uses: raw_rows
SELECT
    event_type, payload_key,
    count(ingest_ts) AS events,
    count(payload ->> payload_key) AS with_value,
    (round(10000 * with_value / nullif(count(ingest_ts), 0)) / 100)::DECIMAL(5, 2) AS coverage_pct
FROM payload_rules
LEFT JOIN raw_rows USING (event_type)
GROUP BY event_type, payload_key

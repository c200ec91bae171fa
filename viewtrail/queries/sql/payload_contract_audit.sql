-- uses: clean_rows
WITH expected AS (
    SELECT event_id, event_type, app_version, payload_key
    FROM clean_rows
    JOIN payload_rules USING (event_type)
    WHERE payload IS NOT NULL AND (only_version IS NULL OR only_version = app_version)
), present AS (
    SELECT event_id, event_type, app_version, unnest(json_keys(payload)) AS payload_key
    FROM clean_rows
)
SELECT event_type, app_version, payload_key, problem, count(*) AS event_count
FROM (
    SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM present)
    UNION ALL
    SELECT *, 'unexpected' FROM (FROM present EXCEPT FROM expected)
    UNION ALL
    SELECT event_id, event_type, app_version, NULL, 'unreadable'
    FROM clean_rows WHERE payload IS NULL
)
GROUP BY ALL

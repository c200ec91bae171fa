-- uses: raw_rows
SELECT event_id, count(*) AS occurrence
FROM raw_rows
WHERE validation_status = 'PASS'
GROUP BY event_id
HAVING count(*) > 1

-- uses: parsed_messages
-- What ingestion makes of each message. The spelling of a payload that came as an object is open.
SELECT
    * EXCLUDE (ingest_ts),
    if(json_valid(properties), properties, NULL) ->> 'content_id' AS content_id,
    ingest_ts
FROM parsed_messages

-- uses: clean_rows
SELECT event_id, user_id, event_ts, payload ->> 'query_text' AS query_text
FROM clean_rows
WHERE event_type = 'search'
    AND 'night' IN string_split(lower(regexp_replace(query_text, '[^A-Za-z0-9]', ' ', 'g')), ' ')

-- uses: user_days
SELECT
    user_id,
    sum(if(days_ago BETWEEN 7 AND 13, session_count, 0))::BIGINT AS prior_sessions,
    sum(if(days_ago BETWEEN 0 AND 6, session_count, 0))::BIGINT AS recent_sessions
FROM (SELECT *, (SELECT max(ingest_ts)::DATE FROM raw_rows) - ts::DATE AS days_ago FROM user_days)
WHERE user_id <> ''
GROUP BY user_id
HAVING 2 * recent_sessions < prior_sessions

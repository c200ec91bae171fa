-- uses: user_days
SELECT *
FROM user_days
WHERE user_id = (
    SELECT user_id FROM raw_rows WHERE user_id <> ''
    GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)

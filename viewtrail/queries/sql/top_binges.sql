-- uses: viewing_streaks
SELECT
    (row_number() OVER (ORDER BY titles_played DESC, user_id, viewing_streak_number))::INT
        AS binge_rank,
    * EXCLUDE (content_events, distinct_content_types)
FROM viewing_streaks
WHERE titles_played >= 3
QUALIFY binge_rank <= 10

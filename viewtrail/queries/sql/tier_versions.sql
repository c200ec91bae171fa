-- uses: user_rows
-- The tier history, without its surrogate key.
SELECT
    user_id, v.subscription_tier, behavioral_archetype,
    (lead(v.valid_from) OVER history IS NULL)::INT AS is_current,
    v.valid_from,
    lead(v.valid_from) OVER history AS valid_to
FROM (
    SELECT *
    FROM (
        SELECT user_id, subscription_tier, valid_from FROM user_rows
        UNION ALL
        SELECT user_id, arg_max(payload ->> 'new_tier', event_id), event_ts
        FROM clean_rows
        WHERE event_type = 'subscription_change'
            AND event_ts > TIMESTAMP '2026-07-01'
            AND (payload ->> 'new_tier') IN ('free', 'basic', 'premium')
        GROUP BY user_id, event_ts
    )
    QUALIFY subscription_tier
        IS DISTINCT FROM lag(subscription_tier) OVER (PARTITION BY user_id ORDER BY valid_from)
) v
JOIN user_rows USING (user_id)
WINDOW history AS (PARTITION BY user_id ORDER BY v.valid_from)

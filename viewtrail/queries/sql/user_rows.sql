-- uses: sessionize_aware_events
-- The first load of the user dimension, without its surrogate key.
SELECT
    user_id,
    CASE WHEN n >= 40 THEN 'premium' WHEN n BETWEEN 3 AND 9 THEN 'free' ELSE 'basic' END
        AS subscription_tier,
    device_type,
    app_version,
    CASE
        WHEN n >= 40 THEN 'power' WHEN n >= 10 THEN 'regular' WHEN n >= 3 THEN 'casual'
        ELSE 'low_activity'
    END AS behavioral_archetype,
    CASE
        WHEN n >= 40 THEN 0.05 WHEN n >= 20 THEN 0.15 WHEN n >= 10 THEN 0.35 WHEN n >= 3 THEN 0.65
        ELSE 0.90
    END::DECIMAL(5, 2) AS churn_risk_score,
    1 AS is_current,
    TIMESTAMP '2026-07-01' AS valid_from,
    NULL::TIMESTAMP AS valid_to
FROM clean_rows
JOIN (SELECT user_id, max(session_number_aware) AS n FROM sessionize_aware_events GROUP BY ALL)
    USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1

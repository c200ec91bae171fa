-- uses: timeout_figures
SELECT
    timeout_minutes,
    coalesce(round(1000 * (n - base.n) / nullif(base.n, 0)) / 10, 0)::DECIMAL(18, 1)
        AS sessions_change_pct,
    coalesce(round(1000 * (span - base.span) / nullif(base.span, 0)) / 10, 0)::DECIMAL(18, 1)
        AS duration_change_pct,
    coalesce(round(1000 * (size - base.size) / nullif(base.size, 0)) / 10, 0)::DECIMAL(18, 1)
        AS events_change_pct
FROM (
    SELECT
        timeout_minutes,
        total_sessions AS n,
        10 * avg_duration_sec AS span,
        10 * avg_events_per_session AS size,
        max(if(timeout_minutes = 30, {n: n, span: span, size: size}, NULL)) OVER () AS base
    FROM timeout_figures
)

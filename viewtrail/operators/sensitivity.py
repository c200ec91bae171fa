"""Sensitivity of session metrics to the inactivity timeout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions.clock import whole_seconds_between
from viewtrail.functions.numbers import exact_mean, null_to_zero, percent, decimal_ratio
from viewtrail.operators.reports import create_label_rows, union_by_name
from viewtrail.operators.session_rules import SessionRule
from viewtrail.operators.sessions import (
    build_activity_slices,
    compute_event_gaps,
    slice_session_number,
)


def compute_timeout_sensitivity(
    events: DataFrame, minutes: Sequence[int] = (15, 30, 60)
) -> DataFrame:
    """Return one row of session metrics per flat timeout, in a single pass over the events.

    The quartiles are approximate, with a relative rank error of at most 1/10,000.
    """
    rules = {timeout: SessionRule(timeout * 60) for timeout in minutes}
    number_cols = {
        f"number_{timeout}": slice_session_number(rule)
        for timeout, rule in rules.items()
    }
    timeout_structs = [
        F.struct(
            F.lit(timeout).alias("timeout_minutes"), F.col(name).alias("session_number")
        )
        for timeout, name in zip(rules, number_cols)
    ]
    sessions = (
        build_activity_slices(events, list(rules.values()))
        .withColumns(number_cols)
        .select("*", F.inline(F.array(*timeout_structs)))
        .groupBy("user_id", "timeout_minutes", "session_number")
        .agg(
            whole_seconds_between(F.min("session_start"), F.max("session_end")).alias(
                "duration"
            ),
            F.sum("event_count").alias("events"),
        )
    )
    # Placeholder rows keep timeouts with no sessions in the output. Aggregates ignore their nulls.
    placeholders = create_label_rows(
        events.sparkSession, "timeout_minutes", list(rules)
    )
    session_count = F.count("events")
    bounce_count = F.count_if(F.col("events") == 1)
    user_count = F.count_if(F.col("session_number") == 1)
    quartiles = F.percentile_approx("duration", [0.25, 0.5, 0.75], 10_000)
    return (
        union_by_name([sessions, placeholders])
        .groupBy("timeout_minutes")
        .agg(
            session_count.alias("total_sessions"),
            bounce_count.alias("single_event_sessions"),
            null_to_zero(exact_mean("duration")).alias("avg_duration_sec"),
            null_to_zero(exact_mean("events")).alias("avg_events_per_session"),
            null_to_zero(percent(bounce_count, session_count, 4, 1)).alias(
                "bounce_rate_pct"
            ),
            null_to_zero(decimal_ratio(session_count, user_count)).alias(
                "sessions_per_user"
            ),
            null_to_zero(quartiles[0]).alias("p25_duration_sec"),
            null_to_zero(quartiles[1]).alias("median_duration_sec"),
            null_to_zero(quartiles[2]).alias("p75_duration_sec"),
        )
    )


def compute_sensitivity_deltas(
    sensitivity: DataFrame, baseline_minutes: int = 30
) -> DataFrame:
    """Return each timeout's percent change from the baseline metrics, or 0 if the baseline is 0."""
    is_baseline = F.col("timeout_minutes") == baseline_minutes
    global_window = Window.partitionBy()

    def pct_change(metric_col: str) -> Column:
        baseline = F.max(F.when(is_baseline, F.col(metric_col))).over(global_window)
        delta_pct = percent(F.col(metric_col) - baseline, baseline, 18, 1)
        return F.when(baseline.isNotNull(), null_to_zero(delta_pct))

    return sensitivity.select(
        "timeout_minutes",
        pct_change("total_sessions").alias("sessions_change_pct"),
        pct_change("avg_duration_sec").alias("duration_change_pct"),
        pct_change("avg_events_per_session").alias("events_change_pct"),
    )


def compute_gap_histogram(
    events: DataFrame, minutes: Sequence[int] = (1, 5, 15, 30, 60, 240)
) -> DataFrame:
    """Return a histogram of gaps between a user's events, split by ``is_content_continuation``.

    Each bucket covers gaps above the previous bound and up to ``up_to_minutes`` inclusive, which
    is null for the overflow bucket. A good timeout lies where the counts drop off.
    """
    gap = F.col("gap_seconds")
    upper_bound = F.coalesce(
        *(F.when(gap <= 60 * bound, bound) for bound in sorted(minutes))
    )
    return (
        compute_event_gaps(
            events.select("event_id", "user_id", "event_type", "event_ts")
        )
        .frame()
        .where(gap.isNotNull())
        .groupBy("is_content_continuation", upper_bound.alias("up_to_minutes"))
        .agg(F.count("*").alias("gaps"))
    )

"""Comparison of flat and activity-aware sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.numbers import exact_mean, null_to_zero, percent
from viewtrail.operators.reports import combine_single_rows, union_by_name, get_top_rows
from viewtrail.operators.session_rules import (
    ACTIVITY_AWARE_RULE,
    FLAT_RULE,
    SessionRule,
)
from viewtrail.operators.sessions import build_activity_slices
from viewtrail.operators.streaks import binge_summary


def _count_sessions_per_user(session_starts: DataFrame) -> DataFrame:
    flat_count = null_to_zero(F.sum("flat"))
    aware_count = null_to_zero(F.sum("aware"))
    return session_starts.groupBy("user_id").agg(
        flat_count.alias("basic_session_count"),
        aware_count.alias("aware_session_count"),
        (flat_count - aware_count).alias("sessions_saved"),
    )


def compare_sessions(flat_df: DataFrame, aware_df: DataFrame) -> DataFrame:
    """Count each user's sessions in both tables, and the splits the activity-aware rule avoids."""
    session_starts = [
        flat_df.selectExpr("user_id", "1 AS flat"),
        aware_df.selectExpr("user_id", "1 AS aware"),
    ]
    return _count_sessions_per_user(union_by_name(session_starts))


def compare_rules(
    events: DataFrame,
    flat_rule: SessionRule = FLAT_RULE,
    aware_rule: SessionRule = ACTIVITY_AWARE_RULE,
) -> DataFrame:
    """Compute the same result as :func:`compare_sessions` in one pass over the clean events."""
    session_starts = build_activity_slices(events, [flat_rule, aware_rule]).select(
        "user_id",
        flat_rule.starts_session().alias("flat"),
        aware_rule.starts_session().alias("aware"),
    )
    return _count_sessions_per_user(session_starts)


def get_top_sessions_saved(comparison: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` users for whom the activity-aware rule avoids the most splits."""
    affected_users = comparison.where("sessions_saved > 0")
    return get_top_rows(
        affected_users, [F.desc("sessions_saved"), "user_id"], n, "top_rank"
    )


def summarize_session_comparison(comparison: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compare_sessions` into a single row of totals."""
    return comparison.agg(
        null_to_zero(F.sum("basic_session_count")).alias("flat_sessions"),
        null_to_zero(F.sum("aware_session_count")).alias("aware_sessions"),
        null_to_zero(F.sum("sessions_saved")).alias("splits_prevented"),
        percent(F.sum("sessions_saved"), F.sum("basic_session_count")).alias(
            "reduction_pct"
        ),
        F.count_if(F.col("sessions_saved") > 0).alias("users_affected"),
    )


def summarize_sessionization(
    flat_df: DataFrame, aware_df: DataFrame, streaks: DataFrame
) -> DataFrame:
    """Return a one-row summary of flat sessions, activity-aware sessions and binge streaks."""
    return combine_single_rows(
        summarize_session_comparison(compare_sessions(flat_df, aware_df)),
        flat_df.agg(
            exact_mean("event_count").alias("avg_events_flat"),
            exact_mean("duration_seconds").alias("avg_duration_flat_sec"),
        ),
        aware_df.agg(exact_mean("duration_seconds").alias("avg_duration_aware_sec")),
        binge_summary(streaks),
    )

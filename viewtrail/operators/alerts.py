"""Alerts computed from the rollups. Each row is one alert; an empty result means none fired."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from viewtrail.functions.clock import (
    FIVE_MINUTES,
    TimestampLike,
    to_interval_string,
    add_duration,
    utc_date,
)
from viewtrail.functions.numbers import null_to_zero, percent
from viewtrail.functions.text import is_null_or_empty
from viewtrail.operators.filters import filter_recent

# About four times the malformed event rate of a healthy feed.
VIOLATION_THRESHOLD_PCT = Decimal("2")
ALERT_LOOKBACK = timedelta(minutes=10)


def _aggregate_violation_rates(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        null_to_zero(F.sum("total")).alias("total_events"),
        null_to_zero(F.sum("violations")).alias("total_violations"),
        percent(F.sum("violations"), F.sum("total")).alias("violation_rate_pct"),
    )


def _filter_above_threshold(
    rates: DataFrame, threshold_pct: Decimal | float
) -> DataFrame:
    """Keep rows whose violation rate exceeds the threshold.

    Compares raw counts because the reported rate is rounded, e.g. from 2.004% to 2.00%.
    """
    scaled_threshold = F.col("total_events") * F.lit(Decimal(str(threshold_pct)))
    return rates.where(F.col("total_violations") * 100 > scaled_threshold)


def compute_violation_rate(rollup: DataFrame) -> DataFrame:
    """Return one row with a violation rollup's event count, violation count and violation rate."""
    return _aggregate_violation_rates(rollup.groupBy())


def violation_alert(
    rollup: DataFrame,
    as_of: TimestampLike,
    lookback: timedelta = ALERT_LOOKBACK,
    threshold_pct: Decimal | float = VIOLATION_THRESHOLD_PCT,
) -> DataFrame:
    """Return one row if the buckets starting within ``lookback`` together exceed the threshold."""
    message = F.format_string(
        "%d of %d recent events have no user or no type: %s%%, where the limit is %s%%.",
        "total_violations",
        "total_events",
        F.col("violation_rate_pct").cast("string"),
        F.lit(str(threshold_pct)),
    )
    recent_buckets = filter_recent(rollup, "ts", lookback, as_of)
    return _filter_above_threshold(
        compute_violation_rate(recent_buckets), threshold_pct
    ).withColumn("alert_message", message)


def build_violation_alert_history(
    rollup: DataFrame,
    window_duration: timedelta = ALERT_LOOKBACK,
    step: timedelta = FIVE_MINUTES,
    threshold_pct: Decimal | float = VIOLATION_THRESHOLD_PCT,
) -> DataFrame:
    """Return every sliding window above the threshold. ``step`` is the rollup's bucket size."""
    window_rates = _aggregate_violation_rates(
        rollup.groupBy(
            F.window(
                "ts", to_interval_string(window_duration), to_interval_string(step)
            )
        )
    )
    return (
        _filter_above_threshold(window_rates, threshold_pct)
        .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
        .drop("window")
    )


def volume_drop_alerts(
    rollup: DataFrame,
    since: TimestampLike,
    as_of: TimestampLike,
    min_events: int = 1,
    step: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Return the completed buckets from ``since`` on where traffic first fell below ``min_events``.

    Empty buckets have no rollup row, so an anti join finds active buckets with no active successor.
    """
    active_buckets = rollup.where(F.col("event_count") >= min_events)
    is_in_range = (F.col("ts") >= F.lit(since)) & (
        add_duration("ts", step) <= F.lit(as_of)
    )
    return (
        active_buckets.select(
            add_duration("ts", step).alias("ts"),
            F.col("event_count").alias("previous_count"),
        )
        .join(active_buckets, "ts", "left_anti")
        .where(is_in_range)
    )


def detect_churn_signals(
    daily_rollup: DataFrame, as_of: TimestampLike, days: int = 7, ratio: float = 0.5
) -> DataFrame:
    """Return users whose session count in the last ``days`` is below ``ratio`` of the prior period's."""
    age_days = F.datediff(utc_date(F.lit(as_of)), utc_date("ts"))
    session_count = F.col("session_count")
    is_recent = F.col("age") < days
    return (
        daily_rollup.withColumn("age", age_days)
        .where(~is_null_or_empty("user_id") & F.col("age").between(0, 2 * days - 1))
        .groupBy("user_id")
        .agg(
            null_to_zero(F.sum(F.when(~is_recent, session_count))).alias(
                "prior_sessions"
            ),
            null_to_zero(F.sum(F.when(is_recent, session_count))).alias(
                "recent_sessions"
            ),
        )
        .where(F.col("recent_sessions") < F.col("prior_sessions") * ratio)
    )

"""Counts per event-time bucket over raw events, including duplicate and invalid rows.

Rows without a valid timestamp are skipped. The ``ts`` column holds the bucket start. The volume,
violation and ad funnel rollups accept both streaming and batch DataFrames.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.events import AD_TYPES
from viewtrail.functions.clock import (
    DAY,
    FIVE_MINUTES,
    parse_iso_timestamp,
    to_interval_string,
    add_duration,
)
from viewtrail.functions.evaluation import evaluate_once
from viewtrail.functions.text import empty_to_null, is_null_or_empty

# HLL sketches use 2**14 registers, for a standard error of 0.8%. Small sets are stored sparsely.
SKETCH_BITS = 14


def filter_timed_events(bronze: DataFrame) -> DataFrame:
    """Add ``event_ts`` and drop rows with an unparseable timestamp. No-op if the column exists."""
    if "event_ts" in bronze.columns:
        return bronze
    return bronze.withColumn("event_ts", evaluate_once(parse_iso_timestamp())).where(
        "event_ts IS NOT NULL"
    )


def is_malformed() -> Column:
    """Return true for rows with a null or empty user ID or event type."""
    return is_null_or_empty("user_id") | is_null_or_empty("event_type")


def is_too_late(max_delay: timedelta) -> Column:
    """Return true for rows ingested more than ``max_delay`` after their own event time.

    Unlike a watermark, this prevents one client's clock skew from marking other events as late.
    """
    return F.col("ingest_ts") > add_duration("event_ts", max_delay)


def _aggregate_by_bucket(
    bronze: DataFrame, step: timedelta, keys: list[str], **measures: Column
) -> DataFrame:
    return (
        filter_timed_events(bronze)
        .groupBy(*keys, F.window("event_ts", to_interval_string(step)))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(*keys, F.col("window.start").alias("ts"), *measures)
    )


def volume_rollup(bronze: DataFrame, step: timedelta = FIVE_MINUTES) -> DataFrame:
    """Count rows per bucket."""
    return _aggregate_by_bucket(bronze, step, [], event_count=F.count("*"))


def violation_rollup(bronze: DataFrame, step: timedelta = FIVE_MINUTES) -> DataFrame:
    """Count total and malformed rows per bucket."""
    return _aggregate_by_bucket(
        bronze, step, [], total=F.count("*"), violations=F.count_if(is_malformed())
    )


def ad_funnel_rollup(bronze: DataFrame, step: timedelta = FIVE_MINUTES) -> DataFrame:
    """Count impressions, clicks and conversions per bucket, whether attributed or not."""
    ad_events = bronze.where(F.col("event_type").isin(*AD_TYPES))
    return _aggregate_by_bucket(
        ad_events, step, ["event_type"], event_count=F.count("*")
    )


def user_daily_activity(bronze: DataFrame) -> DataFrame:
    """Count events and exact distinct client sessions per user and day."""
    session_count = F.count_distinct(empty_to_null("session_id"))
    return _aggregate_by_bucket(
        bronze, DAY, ["user_id"], session_count=session_count, event_count=F.count("*")
    )


def user_daily_sketches(bronze: DataFrame) -> DataFrame:
    """Compute :func:`user_daily_activity` with sessions stored as a mergeable HLL sketch."""
    session_totals = _aggregate_by_bucket(
        bronze, DAY, ["user_id", "session_id"], event_count=F.count("*")
    )
    return session_totals.groupBy("user_id", "ts").agg(
        F.hll_sketch_agg(empty_to_null("session_id"), SKETCH_BITS).alias(
            "session_sketch"
        ),
        F.sum("event_count").alias("event_count"),
    )


def estimate_sessions(sketches: DataFrame) -> DataFrame:
    """Convert :func:`user_daily_sketches` output to the :func:`user_daily_activity` schema."""
    estimate = F.hll_sketch_estimate("session_sketch")
    return sketches.select(
        "user_id", "ts", estimate.alias("session_count"), "event_count"
    )


def get_latest_buckets(
    rollup: DataFrame, n: int = 20, condition: Column | str | None = None
) -> DataFrame:
    """Return the latest ``n`` rows of a rollup, optionally filtering by ``condition`` first."""
    filtered_df = rollup if condition is None else rollup.where(condition)
    return filtered_df.orderBy(F.desc("ts"), *rollup.columns).limit(n)

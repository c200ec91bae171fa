"""Resampling of irregular measurements into bucketed averages and evenly spaced time series."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions.clock import (
    BUCKET_ORIGIN,
    WEEK,
    bucket_start_from_number,
    bucket_number,
    bucket_start,
)
from viewtrail.functions.numbers import is_finite, null_to_zero
from viewtrail.operators.reports import filter_to_top_keys, get_top_rows_per_key
from viewtrail.operators.rollups import volume_rollup


def compute_bucketed_average(
    df: DataFrame,
    ts_col: str,
    value_col: str,
    step: timedelta,
    keys: Sequence[str] = (),
    origin: datetime = BUCKET_ORIGIN,
) -> DataFrame:
    """Compute ``row_count`` and ``average`` per key and ``bucket_start``.

    Rows with a null key, a null timestamp, or a null or non-finite value are dropped.
    """
    return (
        df.dropna(subset=[*keys, ts_col])
        .where(is_finite(value_col))
        .groupBy(*keys, bucket_start(ts_col, step, origin).alias("bucket_start"))
        .agg(F.count("*").alias("row_count"), F.avg(value_col).alias("average"))
    )


def make_series(
    df: DataFrame,
    ts_col: str,
    value_col: str,
    step: timedelta = WEEK,
    keys: Sequence[str] = (),
    fill_value: float | None = 0.0,
) -> DataFrame:
    """Run :func:`compute_bucketed_average` and fill gaps between each key's first and last bucket.

    Each observed bucket is exploded to generate the empty buckets that follow it. ``position`` is
    the bucket's index on the time axis.
    """
    current_position = F.col("own_position")
    next_position = F.lead(current_position).over(
        Window.partitionBy(*keys).orderBy(current_position)
    )
    is_observed = F.col("position") == current_position
    return (
        compute_bucketed_average(df, ts_col, value_col, step, keys)
        .withColumn("own_position", bucket_number("bucket_start", step))
        .withColumn("last_position", F.coalesce(next_position - 1, current_position))
        .withColumn(
            "position", F.explode(F.sequence(current_position, "last_position"))
        )
        .select(
            *keys,
            "position",
            bucket_start_from_number(F.col("position"), step).alias("bucket_start"),
            null_to_zero(F.when(is_observed, F.col("row_count"))).alias("row_count"),
            F.when(is_observed, F.col("average"))
            .otherwise(fill_value)
            .alias("average"),
        )
    )


def build_top_keys_series(
    df: DataFrame,
    key: str,
    ts_col: str,
    value_col: str,
    n: int = 5,
    step: timedelta = timedelta(days=90),
) -> DataFrame:
    """Run :func:`compute_bucketed_average` for the ``n`` keys with the most rows."""
    return compute_bucketed_average(
        filter_to_top_keys(df, key, n), ts_col, value_col, step, [key]
    )


def get_top_ranges(
    df: DataFrame,
    ts_col: str,
    high_col: str,
    low_col: str,
    keys: Sequence[str] = (),
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` rows per key by ``range`` (high minus low), earliest first on ties."""
    ranges = (
        df.dropna(subset=[*keys, ts_col])
        .where(is_finite(high_col) & is_finite(low_col))
        .withColumn("range", F.col(high_col) - F.col(low_col))
    )
    ranked = get_top_rows_per_key(
        ranges, keys, [F.desc("range"), ts_col, F.desc(high_col)], n, "range_rank"
    )
    return ranked.select(*keys, "range_rank", ts_col, high_col, low_col, "range")


def build_volume_series(bronze: DataFrame, step: timedelta) -> DataFrame:
    """Count raw events per event-time bucket over the ingest time range; empty buckets get 0."""
    first_bucket, last_bucket = (
        bucket_number(agg_fn("ingest_ts"), step) for agg_fn in (F.min, F.max)
    )
    time_spine = (
        bronze.agg(F.sequence(first_bucket, last_bucket).alias("positions"))
        .select(F.explode("positions").alias("position"))
        .withColumn("ts", bucket_start_from_number(F.col("position"), step))
    )
    bucket_counts = time_spine.join(volume_rollup(bronze, step), "ts", "left")
    return bucket_counts.withColumn("event_count", null_to_zero("event_count"))

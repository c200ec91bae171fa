"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark session config: keys with at most this many rows are never treated as hot.
MIN_HOT_ROWS_CONF = "spark.viewtrail.hotKey.minRows"
DEFAULT_MIN_HOT_ROWS = 100_000

_SLOTS_PER_PARTITION = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's Spark session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _detect_skewed_groups(
    df: DataFrame, group_key: Column, weight: Column
) -> Column | None:
    """Return a predicate for groups larger than half an average partition, or None if none are.

    There are always fewer than two such groups per shuffle partition, regardless of data size.
    """
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_CONF, str(DEFAULT_MIN_HOT_ROWS))
    )
    group_sizes = df.groupBy(group_key.alias("group")).agg(F.sum(weight).alias("size"))
    max_groups = 2 * get_shuffle_partitions(df)
    largest = (
        group_sizes.where(F.col("size") > min_rows)
        .orderBy(F.desc("size"))
        .limit(max_groups)
        .collect()
    )
    if not largest:
        return None
    (total_rows,) = df.agg(F.sum(weight)).first()
    skewed_groups = [row.group for row in largest if row.size * max_groups > total_rows]
    return group_key.isin(skewed_groups) if skewed_groups else None


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> Column | None:
    """Return a predicate on ``keys`` that matches hot keys, or None if there are none.

    For pre-aggregated input, ``weight_col`` holds the number of source rows each row represents.
    """
    return _detect_skewed_groups(
        df, F.xxhash64(*keys), F.col(weight_col) if weight_col else F.lit(1)
    )


def detect_hot_slots(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Approximate :func:`detect_hot_keys` at lower cost, with a small share of false positives.

    Rows are counted in a fixed number of hash slots, so very little data is shuffled.
    """
    slot = F.pmod(
        F.xxhash64(*keys), F.lit(get_shuffle_partitions(df) * _SLOTS_PER_PARTITION)
    )
    return _detect_skewed_groups(df, slot, F.lit(1))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, without shuffling a hot key to one task.

    Rows matching ``is_hot`` (see :func:`detect_hot_keys`) are broadcast-joined to their few
    lookup rows.
    """
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    hot_joined = df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot)), list(keys), how
    )
    return df.where(~is_hot).join(lookup_df, list(keys), how).unionByName(hot_joined)

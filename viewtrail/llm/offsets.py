"""Skew-tolerant cumulative sums per key, in a deterministic pseudorandom order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.operators.skew import get_shuffle_partitions


def with_cumulative_offsets(
    df: DataFrame,
    output_column: str,
    key: str,
    amount: Column,
    id_columns: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Add ``output_column``, the sum of ``amount`` over preceding rows with the same ``key``.

    Keys must be non-null. Rows are ordered by a hash of ``id_columns``. The hash's leading bits
    split each key into more buckets than there are partitions, so no task sorts an entire key, and
    each bucket is offset by the total of the preceding buckets. The result is independent of the
    number of buckets. ``df`` is scanned twice.
    """
    sort_hash = F.xxhash64(F.lit(seed), *id_columns)
    bucket_bits = get_shuffle_partitions(df).bit_length() + 1
    bucketed = df.withColumn("_bucket", F.shiftright(sort_hash, 64 - bucket_bits))

    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(key).orderBy("_bucket").rowsBetween(*preceding_frame)
    )
    bucket_window = Window.partitionBy(key, "_bucket")
    preceding_rows = bucket_window.orderBy(sort_hash, *id_columns).rowsBetween(
        *preceding_frame
    )
    bucket_offsets = (
        bucketed.groupBy(key, "_bucket")
        .agg(F.sum(amount).alias("total"))
        .select(key, "_bucket", F.sum("total").over(preceding_buckets).alias("_base"))
    )
    offset = F.zeroifnull("_base") + F.zeroifnull(F.sum(amount).over(preceding_rows))
    return (
        bucketed.join(bucket_offsets, [key, "_bucket"])
        .withColumn(output_column, offset)
        .drop("_bucket", "_base")
    )

"""Materialise intermediate tables in shared storage, where they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewtrail.sources.store import Store

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame, store: Store | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table, in ``store`` if given, and read it back.

    Downstream steps benefit from column pruning and size statistics. Upstream shuffle files are
    cleaned up immediately, so they don't accumulate on executor disks during a long job.
    """
    spark = rows.sparkSession
    path = (store or Store.scratch(spark)).path(f"stage-{uuid.uuid4().hex}")
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)

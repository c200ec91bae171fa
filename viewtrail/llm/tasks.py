"""Helpers for running vectorised Python over DataFrame partitions in bounded memory."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from viewtrail.llm.arrays import run_starts, lengths_to_starts
from viewtrail.operators.skew import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

# Pickle this package by value so its code ships with each task and executors needn't install it.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class WorkerSingleton:
    """An object built lazily from broadcast data and cached once per Python worker."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, including any state left by earlier tasks."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def map_batches(
    rows: DataFrame, step: Callable[..., Batches], schema: str, **arguments: Any
) -> DataFrame:
    """Apply ``step`` to each partition's Arrow batches, passing ``arguments`` as keywords."""
    return rows.mapInArrow(lambda batches: step(batches, **arguments), schema)


def slice_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches into slices with roughly ``max_bytes`` of ``column`` each.

    A slice includes the row that crosses the limit, so it can exceed ``max_bytes``.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = run_starts(lengths_to_starts(sizes) // max_bytes)
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def partition_groups_round_robin(rows: DataFrame, key: str) -> DataFrame:
    """Assign consecutively numbered groups to shuffle partitions round-robin, sorted by ``key``.

    This allows as many groups as memory limits require without needing one task per group.
    """
    partitioned = rows.repartitionById(
        get_shuffle_partitions(rows), rows[key].cast("int")
    )
    return partitioned.sortWithinPartitions(key)


def iter_group_batches(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition already sorted by the integer ``keys``."""
    current_key, buffered = None, []
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise([*run_starts(*key_columns), len(batch)]):
            group_key = [column[start] for column in key_columns]
            if buffered and group_key != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            current_key = group_key
            buffered.append(batch.slice(start, end - start))
    if buffered:
        yield pa.concat_batches(buffered)

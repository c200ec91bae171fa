"""Helpers for reproducible training: deterministic partitioning and parameter rounding."""

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from viewtrail.runtime import materialize

_BASE_PARTITIONS = 3
_ROWS_PER_PARTITION = 200_000
_DECIMALS = 5


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition and sort ``df`` by the unique key ``key_cols`` alone, then materialize it.

    Seeded sampling and per-task sums both depend on partitioning and row order. The partition count
    grows with the row count and is always above one, so training takes the same path at any scale.
    """
    num_partitions = _BASE_PARTITIONS + df.count() // _ROWS_PER_PARTITION
    return materialize(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )


def round_parameters(parameters: ArrayLike) -> np.ndarray:
    """Round fitted parameters to remove floating-point noise caused by task completion order."""
    return np.round(parameters, _DECIMALS)

"""Data quality checks that fail a job on invalid output. Invalid input is only reported."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from viewtrail.operators.reports import count_rows, union_with_labels
from viewtrail.star import StarTable


class CheckFailed(RuntimeError):
    """Raised when a table written by a job fails validation."""


def require(condition: bool, message: str) -> None:
    """Raise :class:`CheckFailed` if the condition is false."""
    if not condition:
        raise CheckFailed(message)


def collect_row_counts(**dfs: DataFrame) -> dict[str, int]:
    """Return the row count of each DataFrame, using a single Spark query."""
    counts = union_with_labels(
        "name", {name: count_rows(df) for name, df in dfs.items()}
    )
    return dict(counts.collect())


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the metrics observed during a write, or ``{}`` if Spark pruned the plan as empty."""
    return observation.get if observation._jo.getRow().length() else {}


def write_conformed(
    table: StarTable, df: DataFrame, write_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Cast rows to the table's schema, write them, and return the written rows and their count.

    The same pass checks that required columns are non-null and that every value fits its type.
    """
    violations = {f"staged rows lack {name}": F.isnull(name) for name in table.required}
    violations |= {
        f"{name} overflows {dtype}": F.isnotnull(name)
        & F.col(name).try_cast(dtype).isNull()
        for name, dtype in sorted(table.columns.items() - df.dtypes)
    }
    violation_counts = (
        F.count_if(is_invalid).alias(violation)
        for violation, is_invalid in violations.items()
    )
    observation = Observation()
    written_df = write_fn(
        table.conform(
            df.observe(observation, F.count("*").alias("rows"), *violation_counts)
        )
    )
    metrics = get_observed_metrics(observation)
    for violation in violations:
        require(
            not metrics.get(violation),
            f"{table.name}: {violation}, in {metrics.get(violation)} rows",
        )
    return written_df, metrics.get("rows", 0)

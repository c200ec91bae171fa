"""Generic table profiling: value distributions, quartiles and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.numbers import finite_or_null, null_to_zero, percent
from viewtrail.operators.ordering import OrderedRows
from viewtrail.operators.reports import create_label_rows, union_by_name
from viewtrail.operators.rollups import SKETCH_BITS
from viewtrail.runtime import materialize


def compute_value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of each value per column, including null, in one scan."""
    counts = (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("row_count"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    joined_df = counts.join(totals, "column_name")
    return joined_df.withColumn("pct", percent("row_count", "total", 4, 1)).drop(
        "total"
    )


def compute_histogram(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Count value frequencies for ``measures``, a mapping of label to numeric column name.

    Each measure also gets a null placeholder row, so measures with no values are still reported.
    """
    counts = (
        df.select(
            *(
                F.col(name).cast("double").alias(label)
                for label, name in measures.items()
            )
        )
        .unpivot([], list(measures), "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("frequency"))
    )
    labels_df = create_label_rows(df.sparkSession, "measure", list(measures))
    return union_by_name([counts, labels_df.withColumn("frequency", F.lit(0))])


def summarize_distributions(*histograms: DataFrame) -> DataFrame:
    """Compute the count, min, max, exact quartiles and mean of each measure in the histograms.

    Quartiles use the nearest-rank method on cumulative frequencies. The built-in exact
    percentile would collect all distinct values of a measure in the memory of one task.
    """
    counts = materialize(union_by_name(histograms))
    totals = counts.groupBy("measure").agg(F.sum("frequency").alias("value_count"))
    ordered_rows = OrderedRows.of(counts, ["measure"], ["value"])
    quartiles = [
        F.expr(
            f"min(value) FILTER (WHERE reached * 100 >= value_count * {pct}) AS p{pct}"
        )
        for pct in (25, 50, 75)
    ]
    return (
        ordered_rows.running_totals(reached=F.col("frequency"))
        .frame()
        .join(
            F.broadcast(totals), "measure"
        )  # Safe to broadcast: one row per requested measure
        .groupBy("measure", "value_count")
        .agg(
            F.min("value").alias("min_value"),
            *quartiles,
            F.max("value").alias("max_value"),
            F.expr("try_divide(sum(value * frequency), sum(frequency))").alias(
                "mean_value"
            ),
        )
    )


def compute_table_stats(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Return one row with the row count, approximate distinct key count and measure statistics.

    The mean, max and min of each measure only include finite values.
    """
    # HLL sketches ignore empty strings, so hash the key first.
    key_sketch = F.hll_sketch_agg(
        F.when(F.col(key).isNotNull(), F.xxhash64(key)), SKETCH_BITS
    )
    agg_fns = {"avg": F.avg, "max": F.max, "min": F.min}
    return df.agg(
        F.count("*").alias("total_rows"),
        null_to_zero(F.hll_sketch_estimate(key_sketch)).alias("distinct_keys"),
        *(
            agg_fn(finite_or_null(name)).alias(f"{label}_{name}")
            for name in measures
            for label, agg_fn in agg_fns.items()
        ),
    )

"""Helpers for building small reports: unions, single-row summaries and top-N ranking."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, with each one's label in a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def create_label_rows(
    spark: SparkSession, label_col: str, labels: Sequence[object]
) -> DataFrame:
    """Create one row per label. Union these with the data to keep empty groups in the output."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    union_df = union_by_name(dfs)
    return union_df.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )


def count_rows(df: DataFrame, count_col: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(count_col))


def pass_or_fail(condition: Column) -> Column:
    """Return 'PASS' where the condition is true, otherwise 'FAIL'."""
    return F.when(condition, "PASS").otherwise("FAIL")


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in a leading ``rank_col`` column.

    Each partition contributes only its local top ``n``, and the window runs after the limit.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def get_top_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1. Spark prunes rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def get_most_frequent(
    df: DataFrame, key: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` values of ``key`` by ``row_count``, breaking ties by ascending key."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return get_top_rows(key_counts, [F.desc("row_count"), key], n, rank_col)


def filter_to_top_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return all rows for the ``n`` most frequent non-null values of ``key``."""
    top_keys = get_most_frequent(df.dropna(subset=[key]), key, n)
    return df.join(F.broadcast(top_keys), key, "left_semi").select(*df.columns)

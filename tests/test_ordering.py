"""Test that splitting hot keys into chunks gives the same results as a plain window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_results_equal, values
from viewtrail.operators.ordering import OrderedRows
from viewtrail.operators.skew import detect_hot_keys, lookup_join


@pytest.fixture(scope="module")
def window(spark):
    return Window.partitionBy("key").orderBy("at", "id")


@pytest.fixture(scope="module")
def rows(awkward_spark):
    """Return skewed rows: a third share one key and timestamp, and a third have a null key."""
    return awkward_spark.range(3000).selectExpr(
        "nullif(id, -1) AS id",  # Arrow rejects a null struct with a non-nullable field
        "CASE id % 3 WHEN 0 THEN 'stuck' WHEN 1 THEN NULL ELSE string(id % 100) END AS key",
        "if(id % 3 = 0, 0, pmod(hash(id), 50)) AS at",
        "if(id % 700 < 3 AND id > 100, id, NULL) AS rare",
    )


@pytest.fixture(scope="module")
def ordered(rows):
    return OrderedRows.of(rows, ["key"], ["at", "id"])


def test_hot_key_is_split_even_with_identical_timestamps(ordered):
    chunk_sizes_df = ordered.rows.groupBy("key", "_piece").agg(
        F.count("*").alias("size")
    )
    assert ordered.has_cuts
    assert chunk_sizes_df.agg(F.max("size")).first()[0] < 3000 / 8


def test_chunked_operations_match_plain_window_functions(rows, ordered, window):
    actual = (
        ordered.previous("before", "id", "rare")
        .following("after", "rare")
        .running_totals(total=F.col("at"), number=F.lit(1))
        .carry_forward(latest=F.col("rare"))
    )
    expected_df = rows.withColumns(
        {
            "before": F.lag(F.struct("id", "rare")).over(window),
            "after": F.lead(F.struct("rare")).over(window),
            "total": F.sum("at").over(window),
            "number": F.count("*").over(window),
            "latest": F.last("rare", True).over(window),
        }
    )
    assert_results_equal(actual.frame(), expected_df)


def test_previous_row_is_found_across_chunks_emptied_by_filter(rows, ordered, window):
    actual = ordered.transform(lambda df: df.where("rare IS NOT NULL")).previous(
        "before", "id"
    )
    expected_df = rows.where("rare IS NOT NULL").withColumn(
        "before", F.lag(F.struct("id")).over(window)
    )
    assert_results_equal(actual.frame(), expected_df)


def test_uniformly_distributed_keys_are_not_split(awkward_spark):
    uniform_df = awkward_spark.range(3000).selectExpr("id", "id % 500 AS key")
    assert not OrderedRows.of(uniform_df, ["key"], ["id"]).has_cuts


def test_detects_only_hot_keys(rows):
    assert set(values(rows.where(detect_hot_keys(rows, ["key"])), "key")) == {
        None,
        "stuck",
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_plain_join(rows, how):
    lookup_df = rows.where("key <> '2'").groupBy("key").count()
    joined_df = lookup_join(
        rows, lookup_df, ["key"], detect_hot_keys(rows, ["key"]), how
    )
    assert_results_equal(joined_df, rows.join(lookup_df, "key", how))

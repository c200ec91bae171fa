"""Tests that audits shuffle few IDs even though they scan every row."""

from tests.comparison import collect_sorted_rows
from tests.shuffles import traffic
from viewtrail.operators import audits


def test_unique_ids_are_shuffled_only_as_hashes(spark):
    ids_df = spark.range(20_001).selectExpr("sha2(string(id % 20000), 256) AS key")
    with traffic(spark) as metrics:
        duplicates = collect_sorted_rows(audits.find_duplicate_keys(ids_df, "key"))
    assert duplicates == [(ids_df.first().key, 2)]
    assert metrics.shuffled_bytes < 20_000 * 25

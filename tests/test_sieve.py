"""Test that Bloom pre-filtering, used to avoid shuffles, never changes a result."""

import pytest

from tests.comparison import assert_results_equal, values
from tests.samples import frame
from viewtrail.operators import sieve


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_no_rows_lost_with_saturated_filter_null_keys_or_mismatched_key_types(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    left_df = frame(spark, "id int", (None,), (None,), (7,), *zip(range(-200, 200)))
    right_df = frame(spark, "id bigint", (None,), (1 << 40,), *zip(range(0, 200, 3)))
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(left_df, right_df, ["id"])
    assert_results_equal(candidates_df.union(unmatched_df), left_df)
    assert not {None, *range(0, 200, 3)} & set(values(unmatched_df, "id"))
    assert not {None, 7} & set(
        values(sieve.split_possible_duplicates(left_df, ["id"]).rest, "id")
    )
    assert_results_equal(
        sieve.bloom_anti_join(left_df, right_df, ["id"]),
        left_df.join(right_df, "id", "left_anti"),
    )

"""Test mixing targets against iterative water-filling, and the splitting tree's distribution."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_rows,
    sort_by_repr,
    random_text,
    collect_sorted_tuples,
)
from viewtrail.llm import queries
from viewtrail.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_sources,
    build_mixed_corpus,
)
from viewtrail.llm.splitting_tree import allocate_shard_quotas, sample_hypergeometric

SMALL_SHARDS = MixSettings(block_words=50, shard_blocks=40)


def brute_force_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(mix_rows: list, input_rows: list[tuple]) -> None:
    expected = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in input_rows
    ]
    assert sort_by_repr(
        (row.doc_id, row.source, row.size) for row in mix_rows
    ) == sort_by_repr(expected)
    rows_by_source = defaultdict(list)
    for row in mix_rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in brute_force_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = {row.taken / row.size for row in source_rows if row.size}
        assert all(
            n in (0, 1, 2, 3) and abs(n - target / source_sizes[source]) < 1
            for n in copy_counts
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    random_rows = [(100 + i, random_text(rng, rng.randrange(60))) for i in range(300)]
    rows_with_source = [
        (*row, rng.choice(["a", "a", "a", "B", "é", None]))
        for row in make_edge_case_rows() + random_rows
    ]
    return [
        *rows_with_source,
        (None, "no id", "tiny"),
        *[(7, "said twice", "tiny")] * 2,
        (8, None, "silent"),
    ]


def test_edge_case_rows_meet_targets_regardless_of_input_order(spark, rows):
    docs = create_docs_df(spark, rows, "source string")
    reversed_docs = create_docs_df(spark, rows[::-1], "source string")
    mix_df = mix_sources(docs, cyclic_weights(docs), SMALL_SHARDS)
    assert_meets_targets(mix_df.collect(), rows)
    placements = collect_sorted_tuples(
        mix_df.select("doc_id", F.inline("places")), "shard", "position", "doc_id"
    )
    shard_sizes = Counter(shard for shard, *_ in placements)
    assert {placement[:2] for placement in placements} == {
        (shard, i) for shard in shard_sizes for i in range(shard_sizes[shard])
    }
    reversed_mix_df = mix_sources(
        reversed_docs.repartition(5), cyclic_weights(reversed_docs), SMALL_SHARDS
    )
    assert (
        collect_sorted_tuples(
            reversed_mix_df.select("doc_id", F.inline("places")),
            "shard",
            "position",
            "doc_id",
        )
        == placements
    )

    corpus_df = build_mixed_corpus(docs, mix_df)
    assert corpus_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(corpus_df, "doc_id", "shard") == sort_by_repr(
        (doc_id, "mine") for *_, doc_id in placements
    )


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs = create_docs_df(
        spark, [(i, "a b", source) for i, source in enumerate("wxyz")], "source string"
    )
    weights_df = spark.createDataFrame(
        [("w", 1.0), ("x", -1.0), ("y", None)], "source string, weight double"
    )
    mix_df = mix_sources(docs, weights_df)
    assert collect_sorted_tuples(mix_df, "source", "taken") == [
        ("w", 6),
        ("x", 0),
        ("y", 0),
        ("z", 0),
    ]


def test_empty_input(spark):
    docs = create_docs_df(spark, [], "source string")
    assert mix_sources(docs, cyclic_weights(docs)).count() == 0


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (7, 5, 8)), F.col("id")
    )
    observed_pmf = {
        k: n / 20_000
        for k, n in spark.range(20_000).groupBy(sample_col).count().collect()
    }
    expected_pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert observed_pmf == pytest.approx(expected_pmf, abs=0.01)


def test_splitting_tree_meets_quotas_and_shard_sizes_with_random_shuffle_variance(
    spark,
):
    quotas = [10_000, 0, 19_990, 47]
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_number int, quota long"
    )
    allocations = allocate_shard_quotas(
        quotas_df, sum(quotas), shard_blocks=100, seed=1
    ).collect()
    counts = np.zeros((301, 4), int)
    for row in sorted(allocations):
        assert row.first_slot == counts[:, row.source_number].sum()
        counts[row.shard, row.source_number] = row["count"]
    assert counts.sum(axis=0).tolist() == quotas
    assert counts.sum(axis=1).tolist() == [100] * 300 + [37]
    assert counts[:-1, 0].var() == pytest.approx(100 * 2 / 9, rel=0.25)


def test_realistic_documents_meet_targets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_sorted_tuples(
        queries.read_documents(spark, data_dir), "doc_id", "text", "source"
    )
    assert_meets_targets(queries.source_mix(spark, data_dir).collect(), rows)

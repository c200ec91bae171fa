"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import permutations

import pytest

from tests.llm.corpus import (
    to_binary_array,
    create_docs_df,
    make_edge_case_rows,
    sort_by_repr,
    random_text,
    collect_sorted_tuples,
)
from viewtrail.llm import queries
from viewtrail.llm.components import connected_components
from viewtrail.llm.near_duplicates import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from viewtrail.llm.shingles import LshBanding, compute_band_hashes

COLUMNS = ("doc_id", "class_id", "n_links", "kept")


def word_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force(rows) -> list[tuple]:
    shingles = {doc_id: word_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in permutations(shingles, 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    class_ids = {doc_id: doc_id for doc_id in shingles}
    while any(class_ids[a] != class_ids[b] for a, b in edges):
        for a, b in edges:
            class_ids[a] = min(class_ids[a], class_ids[b])
    return sort_by_repr(
        (
            doc_id,
            class_ids[doc_id],
            sum(a == doc_id for a, _ in edges),
            doc_id == class_ids[doc_id],
        )
        for doc_id in shingles
    )


def make_text_variants(rng: random.Random, num_variants: int) -> list[str]:
    """Generate variants of a text with up to two words changed.

    Only some pairs of variants meet the similarity threshold.
    """
    base_words = random_text(rng, 120).split()
    edit_positions = (
        rng.sample(range(120), rng.randrange(3)) for _ in range(num_variants)
    )
    return [
        " ".join(
            f"{word}!" if i in positions else word for i, word in enumerate(base_words)
        )
        for positions in edit_positions
    ]


def test_lsh_banding_achieves_target_recall():
    assert LshBanding.for_recall(0.8, 0.9999, 128) == (24, 5)
    with pytest.raises(ValueError, match="can't reach"):
        LshBanding.for_recall(0.1, 0.9999, 16)
    paired_texts = [
        " ".join(f"w{pair_id}-{i}" for i in range(num_words))
        for pair_id in range(1000)
        for num_words in (44, 54)
    ]
    band_hashes = compute_band_hashes(
        to_binary_array(paired_texts), 5, LshBanding(24, 5)
    )
    band_matches = band_hashes[::2] == band_hashes[1::2]
    assert band_matches.mean() == pytest.approx(0.8**5, abs=0.015)
    assert band_matches.any(axis=1).all()


def test_edge_case_texts_and_transitive_matches_at_threshold(spark):
    word_counts = {60: 68, 61: 84, 62: 104, 63: 130}
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, " ".join(map(str, range(num_words))))
            for doc_id, num_words in word_counts.items()
        ),
    ]
    expected = brute_force(rows)
    assert [row[1:3] for row in expected if row[0] in word_counts] == [
        (60, 1),
        (60, 2),
        (60, 1),
        (63, 0),
    ]
    assert (
        collect_sorted_tuples(
            find_near_duplicates(create_docs_df(spark, rows)), *COLUMNS
        )
        == expected
    )


def test_tiles_large_buckets_without_missing_or_duplicate_edges(awkward_spark):
    rng = random.Random(5)
    rows = list(
        enumerate(
            rng.sample(make_text_variants(rng, 90) + make_text_variants(rng, 10), 100)
        )
    )
    docs = create_docs_df(awkward_spark, rows)
    settings = SimilarityJoinSettings(block_texts=12)
    expected = brute_force(rows)
    assert (
        collect_sorted_tuples(find_near_duplicates(docs, settings), *COLUMNS)
        == expected
    )
    expected_ids = sort_by_repr(
        (doc_id,) for doc_id, *_, is_kept in expected if is_kept
    )
    assert (
        collect_sorted_tuples(drop_near_duplicates(docs, settings), "doc_id")
        == expected_ids
    )


def test_drops_null_ids_and_duplicate_rows(spark):
    docs = create_docs_df(
        spark, [(None, "a"), (1, "b c"), (1, "b c"), (2, "b\nc"), (3, "d")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "node") == [
        (1, "mine"),
        (3, "mine"),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).count() == 0


def test_connected_components_maps_long_path_to_single_root(awkward_spark, store):
    path = random.Random(6).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(31, 30)]
    components_df = connected_components(
        awkward_spark.createDataFrame(edges, "node long, parent long"), store
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 24)),
        (31, 30),
    ]


def test_realistic_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_tuples(
        queries.read_documents(spark, data_dir), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, data_dir), *COLUMNS
    ) == brute_force(rows)

"""Test Grace hash deduplication against an in-memory grouping of normalized texts."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.comparison import assert_results_equal, run_duckdb_query
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_rows,
    sort_by_repr,
    random_text,
    collect_sorted_tuples,
)
from viewtrail.llm import exact_duplicates, queries
from viewtrail.llm.exact_duplicates import (
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_by_repr(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_hash_table_compares_content_on_hash_collision():
    table = ContentHashTable(max_bytes=401)
    contents = [b"a", b"b", b"a", b"c", b"b"]
    assert [table.first_record(i, 7, text) for i, text in enumerate(contents)] == [
        0,
        1,
        0,
        None,
        1,
    ]


def test_edge_case_texts_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (100, "a b"),
        (101, "a b"),
        (102, "a\x0b\x0cb"),
        (103, "a b "),
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(create_docs_df(spark, rows)), *COLUMNS
    ) == brute_force(rows)


def test_repartitions_overflowing_buckets_when_all_hashes_collide(spark, monkeypatch):
    rng = random.Random(1)
    texts = [random_text(rng, 20) for _ in range(8)]
    rows = list(enumerate(rng.choices(texts, weights=[9, *[1] * 7], k=150)))
    original_records = exact_duplicates._records
    monkeypatch.setattr(
        exact_duplicates,
        "_records",
        lambda df: original_records(df).withColumn("code", F.lit(5)),
    )
    monkeypatch.setattr(exact_duplicates, "_SLICE_BYTES", 500)
    result_df = find_exact_duplicates(create_docs_df(spark, rows), table_bytes=900)
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force(rows)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    docs = create_docs_df(
        spark, [(None, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c")]
    )
    retained_df = find_exact_duplicates(docs).where("kept")
    assert collect_sorted_tuples(retained_df, "doc_id", "keep_id", "group_size") == [
        (2, 2, 1),
        (2, 2, 3),
        (None, None, 2),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "text", "doc_id", "key") == [
        (text, doc_id, "mine") for text, doc_id in zip("abc", (2, 2, None))
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(create_docs_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_duckdb_query(queries.EXACT_DUPLICATE_GROUPS_SQL, data_dir)
    assert_results_equal(queries.exact_duplicate_groups(spark, data_dir), expected)

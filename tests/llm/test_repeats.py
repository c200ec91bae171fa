"""Tests for repeated-substring removal against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_binary_array,
    create_docs_df,
    make_edge_case_rows,
    sort_by_repr,
    random_text,
    collect_sorted_tuples,
)
from tests.shuffles import traffic, session_without_broadcast_joins
from viewtrail.llm import queries, repeats
from viewtrail.llm.prefix_free import (
    ParseSettings,
    sort_windows,
    parse_phrases,
    extract_triggers,
)
from viewtrail.llm.repeats import SearchLimits, remove_repeats


def brute_force(rows, window_size: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removed_mask)]
        results.append(
            (doc_id, len(data), len(data) - len(kept_bytes), spans, kept_bytes)
        )
    return sort_by_repr(results)


def collect_repeat_results(result_df) -> list[tuple]:
    rows = result_df.collect()
    return sort_by_repr(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab\x00", min_size=8, max_size=60), min_size=1, max_size=6),
    st.integers(1, 8),
)
def test_prefix_free_parse_sorts_and_covers_all_windows(texts, width):
    parse_settings = ParseSettings(width, depth=8)
    columns = {
        "doc_id": range(len(texts)),
        "start": [0] * len(texts),
        "text": to_binary_array(texts),
    }
    phrases = parse_phrases(pa.record_batch(columns), parse_settings)
    _, trigger_ids = np.unique(
        extract_triggers(phrases, parse_settings), axis=0, return_inverse=True
    )
    positions, distinct_windows = [], []
    for trigger_id in set(trigger_ids):
        trigger_phrases = phrases.filter(trigger_ids == trigger_id)
        order = sort_windows(trigger_phrases, parse_settings)
        rows = trigger_phrases.take(order.phrases)
        starts = list(
            zip(rows["doc_id"].to_pylist(), rows["start"].to_numpy() + order.shifts)
        )
        windows = [texts[doc_id][start : start + 8] for doc_id, start in starts]
        assert windows == sorted(windows)
        positions += starts
        distinct_windows += [
            window
            for window, is_new in zip(windows, order.differs_from_previous)
            if is_new
        ]
    assert sorted(positions) == [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 7)
    ]
    assert sorted(distinct_windows) == sorted(
        {texts[doc_id][start : start + 8] for doc_id, start in positions}
    )


def test_handles_edge_case_texts_and_min_length_boundary(spark):
    passage = "".join(random.Random(2).choices("0123456789", k=201))
    rows = [
        *make_edge_case_rows(),
        (60, passage),
        (61, f"<{passage[:99]}>"),
        (62, f"é{passage[100:200]}é"),
    ]
    expected = brute_force(rows)
    assert [row[2] for row in expected if row[0] in (61, 62)] == [0, 100]
    assert (
        collect_repeat_results(remove_repeats(create_docs_df(spark, rows))) == expected
    )


def test_skewed_triggers_split_texts_and_multiple_shuffles_preserve_results(
    spark, monkeypatch
):
    rng = random.Random(3)
    shared_lines = [random_text(rng, num_words) for num_words in (5, 12, 40)]
    rows = [
        (n, f"{random_text(rng, 20)} {rng.choice(shared_lines)} {random_text(rng, 20)}")
        for n in range(120)
    ]
    limits = SearchLimits(
        piece_bytes=150, bucket_phrases=200, trigger_phrases=4, census_step=2, fan_out=3
    )
    widths, original_search = [], repeats._search
    monkeypatch.setattr(
        repeats,
        "_search",
        lambda *args: widths.append(args[1].width) or original_search(*args),
    )
    assert collect_repeat_results(
        remove_repeats(create_docs_df(spark, rows), limits=limits)
    ) == brute_force(rows)
    assert widths == [25, 65, 100]


def test_null_id_and_duplicate_rows_are_not_deduplicated_against_each_other(spark):
    docs_df = create_docs_df(
        spark, [(None, "abcd"), (1, "abcd"), (1, "abcd"), (2, "xabc")]
    )
    result_df = remove_repeats(docs_df, min_bytes=3)
    assert collect_sorted_tuples(result_df, "doc_id", "n_removed") == [
        (1, 0),
        (1, 0),
        (2, 3),
        (None, 0),
    ]


def test_accepts_empty_input_and_rejects_zero_min_bytes(spark):
    assert remove_repeats(create_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(create_docs_df(spark, []), min_bytes=0)


def test_matches_brute_force_on_realistic_documents(spark, data_root):
    docs_df = queries.read_documents(spark, str(data_root / "sf0.001"))
    assert collect_repeat_results(remove_repeats(docs_df)) == brute_force(
        collect_sorted_tuples(docs_df, "doc_id", "text")
    )


def test_shuffles_phrases_in_batches_and_never_shuffles_unchanged_texts(
    spark, monkeypatch
):
    session = session_without_broadcast_joins(spark)
    rng = random.Random(7)
    rows = [(n, rng.randbytes(2000).hex()) for n in range(200)]
    rows.append((200, rows[0][1][:300]))
    shuffle_sizes, original_stage = [], repeats.stage

    def stage_with_metrics(*args):
        with traffic(session) as stage_metrics:
            staged_df = original_stage(*args)
        shuffle_sizes.append(stage_metrics.shuffled_bytes)
        return staged_df

    monkeypatch.setattr(repeats, "stage", stage_with_metrics)
    result_df = remove_repeats(original_stage(create_docs_df(session, rows)))
    with traffic(session) as removal_metrics:
        assert collect_repeat_results(result_df) == brute_force(rows)
    assert max(shuffle_sizes) < 0.6 * sum(shuffle_sizes)
    assert removal_metrics.shuffled_rows < 20

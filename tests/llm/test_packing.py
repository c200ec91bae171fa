"""Test that packing preserves every token and uses a near-minimal number of sequences."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_rows,
    sort_by_repr,
    collect_sorted_tuples,
)
from viewtrail.llm import queries
from viewtrail.llm.packing import assemble_sequences, pack_documents
from viewtrail.llm.packing_plan import plan_packing
from viewtrail.llm.token_ids import CachingEncoder
from viewtrail.llm.tokenizer_files import read_tokenizer, resolve_tokenizer_path

TOKENIZER_FILE = resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(rows, capacity: int):
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            yield doc_id, piece_index, start, len(piece), checksum, piece


def count_sequences(placements, capacity: int) -> int:
    """Count the sequences used by (sequence_id, offset, length) placements.

    Also assert that each sequence is contiguous and fits within ``capacity``.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(size <= capacity for size in sequence_lengths.values())
    return len(sequence_lengths)


def count_planned_sequences(
    histogram: dict[int, int], capacity: int, **plan_options
) -> int:
    placements = [
        (
            slot.first_sequence + i // slot.per_sequence,
            slot.first_offset + i % slot.per_sequence * slot.length,
            slot.length,
        )
        for slot in plan_packing(histogram, capacity, **plan_options)
        for i in range(slot.end_rank - slot.first_rank)
    ]
    assert Counter(length for *_, length in placements) == histogram
    return count_sequences(placements, capacity)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 40)),
    st.integers(1, 20),
    st.floats(0, 0.6),
)
def test_places_every_piece_exactly_once(histogram, groups, small_share):
    count_planned_sequences(histogram, 50, groups=groups, small_share=small_share)


def test_configuration_packing_outperforms_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_planned_sequences(histogram, 100, small_share=1) == 1100
    assert count_planned_sequences(histogram, 100, small_share=0.2) == 900


def test_typical_lengths_produce_minimal_padding_and_compact_plan():
    rng = random.Random(1)
    lengths = [min(math.ceil(rng.lognormvariate(6.3, 1)), 2048) for _ in range(50_000)]
    assert (
        count_planned_sequences(Counter(lengths), 2048) <= 1.001 * sum(lengths) / 2048
    )
    scaled_histogram = {
        length: count * 10**6 for length, count in Counter(lengths).items()
    }
    assert len(plan_packing(scaled_histogram, 2048)) < 20_000


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_caching_encoder_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(resolve_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer_json, cache_bytes=300)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(2)
    fragments = [*" \t\n\xa0\x1cΣσİé'1,", "'s", "The", "<|endoftext|>"]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(10)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_edge_case_rows_round_trip_through_sequences(spark):
    boundary_rows = [
        (70 + i, "a " * num_words) for i, num_words in enumerate((62, 63, 64, 127))
    ]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    packed_df = pack_documents(
        create_docs_df(spark, rows), TOKENIZER_FILE, capacity=64, keep_ids=True
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual_pieces = (
        (*row[:5], sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_df.collect()
    )
    assert sort_by_repr(actual_pieces) == sort_by_repr(expected_pieces(rows, 64))
    count_sequences(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 64
    )


def test_empty_input(spark):
    assert pack_documents(create_docs_df(spark, []), TOKENIZER_FILE).count() == 0


def test_packs_realistic_documents_near_optimally(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_tuples(
        queries.read_documents(spark, data_dir), "doc_id", "text"
    )
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    assert sort_by_repr(row[:5] for row in packed_rows) == sort_by_repr(
        row[:5] for row in expected_pieces(rows, 2048)
    )
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 2048
    )
    assert num_sequences <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1

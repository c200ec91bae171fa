"""Tests that the compiled tokenizer's token counts match the ``tokenizers`` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_binary_array,
    create_docs_df,
    make_edge_case_rows,
    sort_by_repr,
    collect_sorted_tuples,
)
from viewtrail.llm import queries
from viewtrail.llm.byte_bpe import parse_vocabulary
from viewtrail.llm.token_counts import compute_token_counts
from viewtrail.llm.tokenizer_files import read_tokenizer, resolve_tokenizer_path
from viewtrail.llm.transducer import Transducer, count_tokens

TOKENIZER_FILE = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
COLUMNS = ("doc_id", "n_bytes", "n_tokens", "over_limit")
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"'''strevmldS  \n\t!-1é中😀\xa0\x1c\x85", "the", "ll"])
).map("".join)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def transducer():
    return Transducer(
        parse_vocabulary(read_tokenizer(TOKENIZER_FILE)).merges, max_states=500
    )


def expected_rows(rows, reference_counter) -> list[tuple]:
    counts = (
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    )
    return sort_by_repr((*row, row[2] > 512) for row in counts)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1), st.sampled_from([1, 3, 20, 192])
)
def test_matches_library_for_any_text_and_chunk_size(
    transducer, library, texts, chunk_bytes
):
    counts = count_tokens(transducer, to_binary_array(texts), chunk_bytes)
    assert counts.tolist() == list(map(library, texts))


@pytest.mark.parametrize("unit", ["a", "-", " ", "\n", "ab", "1234567", "中"])
def test_matches_library_when_pretoken_spans_many_chunks(transducer, library, unit):
    text = f"x{unit * 5001}y"
    assert count_tokens(transducer, to_binary_array([text])).tolist() == [library(text)]


def test_handles_edge_case_rows_and_empty_input(spark, library):
    boundary_rows = [
        (70, " a" * 512),
        (71, " a" * 513),
        (72, "a <|endoftext|><|endoftext|> <|endoftext|"),
    ]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    assert collect_sorted_tuples(
        compute_token_counts(create_docs_df(spark, rows), TOKENIZER_FILE), *COLUMNS
    ) == expected_rows(rows, library)
    assert compute_token_counts(create_docs_df(spark, []), TOKENIZER_FILE).count() == 0


def test_tokenizes_invalid_utf8_as_replacement_characters(spark, library):
    docs_df = spark.sql("SELECT 1 AS doc_id, string(x'61FFFE62') AS text")
    assert collect_sorted_tuples(
        compute_token_counts(docs_df, TOKENIZER_FILE), "n_bytes", "n_tokens"
    ) == [(4, library("a��b"))]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        parse_vocabulary(
            read_tokenizer(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
        )


def test_matches_library_on_realistic_documents(spark, data_root, library):
    input_dir = str(data_root / "sf0.001")
    rows = collect_sorted_tuples(
        queries.read_documents(spark, input_dir), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.document_token_counts(spark, input_dir), *COLUMNS
    ) == expected_rows(rows, library)

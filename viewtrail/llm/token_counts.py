"""Exact token counting with a finite-state transducer, without materializing the tokens."""

import re

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm import documents
from viewtrail.llm.byte_bpe import SPECIAL, parse_vocabulary
from viewtrail.llm.tasks import Batches, WorkerSingleton, slice_batches, map_batches
from viewtrail.llm.tokenizer_files import read_tokenizer
from viewtrail.llm.transducer import Transducer, count_tokens

_SLICE_BYTES = 4 << 20


def compute_token_counts(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row, regardless of id.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. Counts match the
    ``tokenizers`` library without added special tokens, truncation or padding; a special token
    that appears in the text counts as one token. Invalid UTF-8 bytes are read as replacement
    characters. Runs in a single pass with no shuffle, in time linear in the length of each text.
    """
    vocabulary = parse_vocabulary(read_tokenizer(tokenizer_file))
    texts_df = docs.select(
        documents.doc_id(),
        F.octet_length(documents.text_or_empty()).cast("long").alias("n_bytes"),
        F.make_valid_utf8(documents.text_or_empty()).cast("binary").alias("text"),
    )
    counts_df = map_batches(
        texts_df,
        _count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
        transducer=WorkerSingleton(docs.sparkSession, Transducer, vocabulary.merges),
        special_tokens=vocabulary.special_tokens,
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def _count_batch_tokens(
    batches: Batches, transducer: WorkerSingleton, special_tokens: list[str]
) -> Batches:
    longest_first = sorted(
        (token.encode() for token in special_tokens), key=len, reverse=True
    )
    special_pattern = b"|".join(map(re.escape, longest_first))
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = batch["text"]
        if special_pattern:
            texts = pc.replace_substring_regex(texts, special_pattern, bytes([SPECIAL]))
        counts = count_tokens(transducer.get(), texts)
        yield batch.drop_columns("text").append_column("n_tokens", counts)

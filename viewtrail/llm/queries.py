"""Named queries that run the corpus operators on the ``documents`` table of an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm import (
    exact_duplicates,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
)
from viewtrail.llm.ordinal import OrdinalModel
from viewtrail.llm.token_counts import compute_token_counts
from viewtrail.llm.tokenizer_files import resolve_tokenizer_path
from viewtrail.sources.inputs import read_input

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

# DuckDB SQL equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_input(spark, data_dir, "documents")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> OrdinalModel:
    """Train a model on the ``labels`` table to grade documents as junk, toxic or clean."""
    ratings = quality.grades_from_labels(read_input(spark, data_dir, "labels"))
    return quality.fit_quality_model(docs, ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    return quality.score_quality(docs, quality_model(spark, docs, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return compute_token_counts(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing every 100-byte substring that occurs earlier."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (Jaccard 0.8, five-word shingles)."""
    return near_duplicates.find_near_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained when deduplicating on whitespace-normalised text."""
    return exact_duplicates.find_exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of every chunk."""
    return packing.pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "places"
    )

"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous stage. Results are materialized to the cluster's
shared storage between stages, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.llm import (
    exact_duplicates,
    mixing,
    near_duplicates,
    packing,
    quality,
    queries,
)
from viewtrail.llm.staging import stage
from viewtrail.llm.tokenizer_files import resolve_tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely junk or toxic documents using a model trained on the labels in ``sf_dir``."""
    return quality.filter_quality_documents(
        docs, queries.quality_model(spark, docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match cyclic source weights of 1, 2 and 3."""
    return mixing.build_mixed_corpus(
        docs, mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of every sampled document a position in a 2048-token sequence."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs

"""Helpers to project documents to narrow rows and join operator results back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the document id, cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with null or duplicate ids."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def attach_documents(selected: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of ``selected`` to its full row in ``docs``, added as the struct ``document``.

    The join key is (``doc_id``, ``text_hash``). ``selected`` may repeat a key, while ``docs`` is
    deduplicated on it before the join.
    """
    join_key = F.concat_ws(":", doc_id(), text_hash())
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("document"))
    unique_docs = keyed_docs.repartition("key").dropDuplicates(["key"])
    keyed_selected = selected.withColumn("key", F.concat_ws(":", "doc_id", "text_hash"))
    return keyed_selected.join(unique_docs, "key").drop("key")

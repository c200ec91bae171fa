"""Exact deduplication using Grace hashing.

Records are hash-partitioned into buckets, and a task runs each bucket through a bounded-size
open-addressing hash table. Overflow records are spilled to the shared folder and repartitioned
with a different hash until every bucket fits. Hashes are used only for routing: equality is always
checked on the full content.

Each scan task first deduplicates locally with the same kind of table, so a text with billions of
duplicates is shuffled once per task.
"""

import math
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm import documents
from viewtrail.llm.staging import stage
from viewtrail.llm.tasks import (
    Batches,
    partition_groups_round_robin,
    slice_batches,
    map_batches,
)
from viewtrail.operators.skew import get_shuffle_partitions
from viewtrail.sources.store import Store

TABLE_BYTES = 64 << 20

# Matches runs of ASCII whitespace, except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_ENTRY_BYTES = 200
_TARGET_LOAD_FACTOR = 0.8
_SLICE_BYTES = 4 << 20


class ContentHashTable:
    """A linear-probing hash table that maps content to the id of its first record."""

    def __init__(self, max_bytes: int) -> None:
        self._free_bytes = max_bytes
        max_entries = max_bytes // _ENTRY_BYTES + 1
        self._slots: list[tuple[int, bytes, int] | None] = [None] * (
            2 * max_entries + 1
        )

    @property
    def is_full(self) -> bool:
        """Whether new content is rejected. An empty table accepts content of any size."""
        return self._free_bytes <= 0

    def first_record(self, record: int, code: int, content: bytes) -> int | None:
        """Look up or insert content; return its first record id, or None if it doesn't fit."""
        slot = code % len(self._slots)
        while entry := self._slots[slot]:
            if entry[:2] == (code, content):
                return entry[2]
            slot = (slot + 1) % len(self._slots)
        if self.is_full:
            return None
        self._slots[slot] = (code, content, record)
        self._free_bytes -= len(content) + _ENTRY_BYTES
        return record


def normalised_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    return F.regexp_replace(
        documents.text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def find_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents that have the same :func:`normalised_text`.

    Returns one row per input row, with ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, a ``kept`` flag, ``text_sha256`` (of the normalised text) and ``text_hash``.
    A task holds at most ``table_bytes`` of text, plus one document.

    Null and empty texts form one group. Exactly one row per group is kept, even among identical
    rows. A row with a null id is kept only if every id in its group is null.
    """
    with Store.temporary(docs.sparkSession) as spill_store:
        members = stage(
            _run_match_step(_records(docs), _deduplicate_within_partition, table_bytes),
            spill_store,
        )
        local_representatives = members.where(F.col("first") == F.col("record"))
        representatives = _find_group_representatives(
            local_representatives, table_bytes, spill_store
        )
        return stage(_build_dedup_results(members, representatives))


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    kept_keys = (
        find_exact_duplicates(docs, table_bytes)
        .where("kept")
        .select("doc_id", "text_hash")
    )
    return documents.attach_documents(kept_keys, docs).select("document.*")


def _records(docs: DataFrame) -> DataFrame:
    content = normalised_text().cast("binary").alias("content")
    return docs.select(documents.doc_id(), documents.text_hash(), content).withColumns(
        {
            "record": F.monotonically_increasing_id(),
            "code": F.xxhash64("content"),
            "footprint": F.length("content") + _ENTRY_BYTES,
            "text_sha256": F.sha2("content", 256),
        }
    )


def _find_group_representatives(
    pending: DataFrame, table_bytes: int, spill_store: Store
) -> DataFrame:
    """Map each ``record`` to ``leader``, the representative of all records with its content."""
    levels = [pending.limit(0)]
    while pending_bytes := pending.agg(F.sum("footprint")).first()[0]:
        min_buckets = math.ceil(pending_bytes / (_TARGET_LOAD_FACTOR * table_bytes))
        code = F.xxhash64("code", F.lit(len(levels)))
        bucket = F.pmod(code, max(min_buckets, get_shuffle_partitions(pending))).alias(
            "bucket"
        )
        records = pending.select("record", "code", "footprint", "content", bucket)
        partitioned = partition_groups_round_robin(records, "bucket")
        probed = stage(
            _run_match_step(partitioned, _probe_buckets, table_bytes), spill_store
        )
        levels.append(probed.where(F.col("first").isNotNull()))
        pending = probed.where(F.col("first").isNull())
    matches = (
        level.select("record", F.col("first").alias("leader")) for level in levels
    )
    return reduce(DataFrame.union, matches)


def _build_dedup_results(members: DataFrame, representatives: DataFrame) -> DataFrame:
    """Build the output, pre-aggregating so that each group's window has one row per scan task."""
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "record")
    group_window = Window.partitionBy("leader")
    group_stats = (
        members.groupBy("first")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("size"))
        .join(representatives.withColumnRenamed("record", "first"), "first")
        .select(
            "first",
            F.min("best").over(group_window).alias("best"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return members.join(group_stats, "first").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("record") == F.col("best.record")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _run_match_step(
    records: DataFrame, step: Callable[..., Batches], table_bytes: int
) -> DataFrame:
    schema = f"{records.drop('content').schema.toDDL()}, first long, content binary"
    return map_batches(records, step, schema, table_bytes=table_bytes)


def _deduplicate_within_partition(batches: Batches, table_bytes: int) -> Batches:
    """Point duplicates at an earlier record in the partition and null out their content."""
    table = ContentHashTable(table_bytes)
    for batch in slice_batches(batches, "content", _SLICE_BYTES):
        matches = []
        for entry in _iter_entries(batch):
            table = ContentHashTable(table_bytes) if table.is_full else table
            matches.append(table.first_record(*entry))
        first_ids = pa.array(matches, pa.int64())
        yield _with_first_occurrence(
            batch, first_ids, keeps_content=pc.equal(first_ids, batch["record"])
        )


def _probe_buckets(batches: Batches, table_bytes: int) -> Batches:
    """Probe a new table per bucket. Records with equal content either all match or all overflow."""
    current_bucket = None
    for batch in slice_batches(batches, "content", _SLICE_BYTES):
        matches = []
        for bucket, entry in zip(batch["bucket"].to_pylist(), _iter_entries(batch)):
            if bucket != current_bucket:
                current_bucket = bucket
                table = ContentHashTable(table_bytes)
            matches.append(table.first_record(*entry))
        first_ids = pa.array(matches, pa.int64())
        yield _with_first_occurrence(
            batch, first_ids, keeps_content=first_ids.is_null()
        )


def _iter_entries(batch: pa.RecordBatch) -> zip:
    return zip(*(batch[name].to_pylist() for name in ("record", "code", "content")))


def _with_first_occurrence(
    batch: pa.RecordBatch, first_ids: pa.Array, keeps_content: pa.Array
) -> pa.RecordBatch:
    content = batch["content"].take(
        pc.if_else(keeps_content, pa.arange(0, len(batch)), None)
    )
    metadata = batch.drop_columns("content")
    return metadata.append_column("first", first_ids).append_column("content", content)

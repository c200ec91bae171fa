"""Exact substring deduplication: remove long strings that occur earlier in the corpus.

No corpus-wide suffix array is built. Texts are split into phrases by prefix-free parsing, the
phrases are shuffled into buckets by trigger, and each bucket sorts the suffixes of its own
dictionary and parse. Matching compares bytes rather than hashes, so the result is exact.

Phrases are deduplicated before the shuffle. A hot trigger, one that still ends too many phrases
(for example, inside a very common line), is deferred and its text is reparsed with a wider
trigger. At the maximum width the trigger is the whole window, so all its phrases are duplicates.

Phrases overlap, so their total size is several times that of the text. The search therefore runs
in a few passes, each over a subset of the triggers, with only one pass's shuffle files on disk at
a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm import documents, phrase_search
from viewtrail.llm.arrays import mix_bits
from viewtrail.llm.expressions import let
from viewtrail.llm.phrase_search import MATCHES_SCHEMA, BLOCK_SCHEMA
from viewtrail.llm.prefix_free import ParseSettings, parse_phrases
from viewtrail.llm.staging import stage
from viewtrail.llm.tasks import (
    Batches,
    partition_groups_round_robin,
    iter_group_batches,
    slice_batches,
    map_batches,
)
from viewtrail.operators.sieve import split_by_bloom_filter
from viewtrail.operators.skew import get_shuffle_partitions
from viewtrail.sources.store import Store

_MAX_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class SearchLimits:
    """Tuning parameters that control how the work is partitioned. They don't affect the result.

    Texts are parsed in chunks of ``piece_bytes``. A task holds about ``bucket_phrases`` phrases in
    memory. A trigger is hot if it ends more than ``trigger_phrases`` phrases, as estimated by
    sampling every ``census_step``-th phrase. Each shuffle splits phrases at most ``fan_out`` ways,
    so that serialised blocks stay large enough to compress.
    """

    piece_bytes: int = 1 << 17
    bucket_phrases: int = 100_000
    trigger_phrases: int = 10_000
    census_step: int = 200
    fan_out: int = 1024


@dataclass(frozen=True)
class _ScanPass:
    """One of ``total`` passes over the texts, each handling a disjoint subset of the triggers."""

    number: int = 0
    total: int = 1

    def phrases(self, texts: pa.RecordBatch, parsing: ParseSettings) -> pa.RecordBatch:
        phrases = parse_phrases(texts, parsing)
        if self.total == 1:
            return phrases
        keys = phrase_search.trigger_keys(phrases, parsing)
        return phrases.filter(keys % self.total == self.number)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the same
    document. Occurrences may overlap, never cross documents, and are matched against the original
    input. For every row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as ``start`` and ``end``, and the ``kept`` bytes. These may not be valid UTF-8, since
    a span can end in the middle of a character.

    Rows with a null id can't be ordered, so they are left unchanged and don't affect other rows.
    Rows that share an id count as one document, and the spans found for it are removed from each.
    """
    if not 1 <= min_bytes <= 10_000:
        raise ValueError(f"min_bytes must lie between 1 and 10,000, not {min_bytes}")
    texts = docs.select(documents.doc_id(), documents.text_bytes())
    with Store.temporary(docs.sparkSession) as store:
        matches = _find_repeated_spans(
            _pieces(texts, min_bytes, limits), min_bytes, limits, store
        )
        spans = stage(_merge_spans(matches))
    candidates, unmatched = split_by_bloom_filter(texts, spans, ["doc_id"])
    return (
        candidates.join(spans, "doc_id", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("kept", _remove_spans(F.col("text"), F.col("spans")))
        .withColumn("n_bytes", F.length("text").cast("long"))
        .selectExpr(
            "doc_id", "n_bytes", "n_bytes - length(kept) n_removed", "spans", "kept"
        )
    )


def _pieces(texts: DataFrame, depth: int, limits: SearchLimits) -> DataFrame:
    """Split texts into overlapping chunks so each ``depth``-byte window lies in exactly one."""
    start = F.explode(
        F.sequence(F.lit(0), F.length("text") - depth, F.lit(limits.piece_bytes))
    )
    chunk = F.substring("text", F.col("start") + 1, limits.piece_bytes + depth - 1)
    eligible = texts.where(F.col("doc_id").isNotNull() & (F.length("text") >= depth))
    return eligible.withColumn("start", start).withColumn("text", chunk)


def _find_repeated_spans(
    chunks: DataFrame, depth: int, limits: SearchLimits, store: Store
) -> DataFrame:
    spans = []
    for width in sorted({math.ceil(depth * fraction) for fraction in (0.25, 0.65, 1)}):
        parsing = ParseSettings(width, depth)
        sampled = map_batches(
            chunks, _sample_trigger_keys, "key long", parsing=parsing, limits=limits
        )
        key_sample = stage(sampled, store)
        n_phrases = key_sample.count() * limits.census_step
        hot_trigger_filter = _build_hot_trigger_filter(
            key_sample.where(F.lit(width < depth)), n_phrases, limits
        )
        matches = _search(chunks, parsing, hot_trigger_filter, n_phrases, limits, store)
        spans.append(matches.where("text IS NULL").drop("text"))
        if not hot_trigger_filter.any():
            break
        chunks = matches.where("text IS NOT NULL").drop("end")
    return reduce(DataFrame.union, spans)


def _build_hot_trigger_filter(
    key_sample: DataFrame, n_phrases: int, limits: SearchLimits
) -> np.ndarray:
    """Build a bitmap filter of the hot triggers. It is at most 32 MB and allows false positives."""
    bitmap = np.zeros(
        min(n_phrases // limits.trigger_phrases + 1, _MAX_FILTER_WORDS), np.int64
    )
    bits = (
        key_sample.groupBy("key")
        .count()
        .where(F.col("count") * limits.census_step > limits.trigger_phrases)
        .groupBy((F.shiftrightunsigned("key", 6) % len(bitmap)).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _search(
    chunks: DataFrame,
    parsing: ParseSettings,
    crowded: np.ndarray,
    n_phrases: int,
    limits: SearchLimits,
    store: Store,
) -> DataFrame:
    """Partition phrases into successively finer buckets, search the finest, and stage the matches.

    ``crowded`` is the hot trigger filter. There is one more pass than there are shuffles, so the
    disk never holds all phrases at once.
    """
    total_buckets = n_phrases // limits.bucket_phrases + 1
    n_passes = len(_bucket_counts_per_shuffle(total_buckets, limits)) + 1
    n_buckets = max(math.ceil(total_buckets / n_passes), get_shuffle_partitions(chunks))
    bucket_counts = _bucket_counts_per_shuffle(n_buckets, limits)
    common_kwargs = {
        "crowded": chunks.sparkSession.sparkContext.broadcast(crowded),
        "limits": limits,
    }

    def find_matches(turn: _ScanPass) -> DataFrame:
        partitioner = _PhrasePartitioner(parsing, bucket_counts[0])
        blocks = map_batches(
            chunks, partitioner.deal_texts, BLOCK_SCHEMA, turn=turn, **common_kwargs
        )
        for bucket_count in bucket_counts[1:]:
            shuffled = _repartition_blocks(
                blocks, shares=math.ceil(n_buckets / partitioner.n_buckets)
            )
            partitioner = _PhrasePartitioner(parsing, bucket_count)
            blocks = map_batches(shuffled, partitioner.deal_again, BLOCK_SCHEMA)
        return map_batches(
            _repartition_blocks(blocks),
            _search_buckets,
            MATCHES_SCHEMA,
            parsing=parsing,
        )

    passes = (_ScanPass(pass_index, n_passes) for pass_index in range(n_passes))
    return reduce(
        DataFrame.union, (stage(find_matches(scan_pass), store) for scan_pass in passes)
    )


def _bucket_counts_per_shuffle(n_buckets: int, limits: SearchLimits) -> list[int]:
    """Return the number of buckets after each shuffle."""
    bucket_counts = [n_buckets]
    while bucket_counts[0] > limits.fan_out:
        bucket_counts.insert(0, math.ceil(bucket_counts[0] / limits.fan_out))
    return bucket_counts


def _repartition_blocks(blocks: DataFrame, shares: int = 1) -> DataFrame:
    """Repartition blocks by bucket, salting each bucket into ``shares`` groups to fit in memory."""
    salted_key = F.col("bucket") * shares + F.pmod(F.xxhash64("parcel"), shares)
    return partition_groups_round_robin(blocks.withColumn("share", salted_key), "share")


@dataclass(frozen=True)
class _PhrasePartitioner:
    """Serialises phrases into buckets by trigger. Matches pass through with negative bucket ids."""

    parsing: ParseSettings
    n_buckets: int

    def deal_texts(
        self,
        batches: Batches,
        crowded: Broadcast,
        limits: SearchLimits,
        turn: _ScanPass,
    ) -> Batches:
        for phrases, duplicates in _iter_deduplicated_phrases(
            batches, self.parsing, limits, turn
        ):
            keys = phrase_search.trigger_keys(phrases, self.parsing)
            is_hot = (
                crowded.value[(keys >> 6) % len(crowded.value)] >> (keys & 63) & 1 == 1
            )
            deferred = phrase_search.phrases_to_matches(
                phrases.filter(is_hot), keep_text=True
            )
            matches = pa.concat_batches([duplicates, deferred])
            salt = phrases["doc_id"][:1].to_numpy() ^ phrases["start"][0].as_py()
            match_bucket = self._buckets(mix_bits(salt.view(np.uint64)))
            yield phrase_search.serialize_buckets(
                matches, np.repeat(~match_bucket, len(matches))
            )
            yield phrase_search.serialize_buckets(
                phrases.filter(~is_hot), self._buckets(keys[~is_hot])
            )

    def deal_again(self, batches: Batches) -> Batches:
        for blocks in iter_group_batches(batches, "share"):
            if _is_match_bucket(blocks):
                yield blocks.drop_columns("share")
            else:
                phrases = phrase_search.deserialize_blocks(blocks)
                keys = phrase_search.trigger_keys(phrases, self.parsing)
                yield phrase_search.serialize_buckets(phrases, self._buckets(keys))

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        """Range-partition the keys, so that each coarse bucket maps to only a few finer ones."""
        return ((keys >> 32) * self.n_buckets >> 32).astype(np.int64)


def _search_buckets(batches: Batches, parsing: ParseSettings) -> Batches:
    for blocks in iter_group_batches(batches, "share"):
        pa.default_memory_pool().release_unused()
        rows = phrase_search.deserialize_blocks(blocks)
        yield from (
            [rows]
            if _is_match_bucket(blocks)
            else phrase_search.find_repeated_spans(rows, parsing)
        )


def _is_match_bucket(blocks: pa.RecordBatch) -> bool:
    return blocks["bucket"][0].as_py() < 0


def _iter_deduplicated_phrases(
    batches: Batches,
    parsing: ParseSettings,
    limits: SearchLimits,
    turn: _ScanPass = _ScanPass(),
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield memory-bounded batches of deduplicated phrases, with their duplicates as matches."""
    texts = slice_batches(batches, "text", limits.piece_bytes)
    parsed = (turn.phrases(batch, parsing) for batch in texts)
    deduplicated = (
        phrase_search.deduplicate_phrases(phrases) for phrases in parsed if len(phrases)
    )
    while True:
        buffered, duplicates = [], []
        for phrases, spans in deduplicated:
            buffered.append(phrases)
            duplicates.append(spans)
            if sum(map(len, buffered + duplicates)) >= limits.bucket_phrases:
                break
        if not buffered:
            return
        phrases, spans = phrase_search.deduplicate_phrases(pa.concat_batches(buffered))
        buffered.clear()
        pa.default_memory_pool().release_unused()
        yield phrases, pa.concat_batches([*duplicates, spans])


def _sample_trigger_keys(
    batches: Batches, parsing: ParseSettings, limits: SearchLimits
) -> Batches:
    for phrases, _ in _iter_deduplicated_phrases(batches, parsing, limits):
        keys = phrase_search.trigger_keys(phrases[:: limits.census_step], parsing)
        yield pa.record_batch({"key": keys.view(np.int64)})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))

    def extract_gaps(content: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        )

    return F.array_join(let(text, extract_gaps).cast("array<string>"), "").cast(
        "binary"
    )

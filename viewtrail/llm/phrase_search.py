"""Executor-side phrase operations: deduplication, shuffle serialization, and per-bucket search.

Matches have ``doc_id``, ``start`` and ``end``. Those with a null ``text`` are spans that duplicate
earlier text. Those with a ``text`` are unresolved spans, deferred to a pass with a wider trigger.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtrail.llm.arrays import factorize, run_starts, lengths_to_starts
from viewtrail.llm.hashing import row_hashes
from viewtrail.llm.prefix_free import ParseSettings, sort_windows, extract_triggers
from viewtrail.llm.tasks import Batches

MATCHES_SCHEMA = "doc_id long, start int, end int, text binary"
BLOCK_SCHEMA = "bucket long, parcel binary"

_SORT_BATCH_BYTES = 1 << 19


def trigger_keys(phrases: pa.RecordBatch, settings: ParseSettings) -> np.ndarray:
    """Hash each phrase's trigger. The hash is used only for partitioning, never for equality."""
    return row_hashes(extract_triggers(phrases, settings))


def deduplicate_phrases(
    phrases: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each distinct phrase text, and the duplicates as matches."""
    codes = factorize(phrases["text"])
    positions, _ = _encode_positions(phrases)
    first_positions = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, codes, positions)
    is_duplicate = positions > first_positions[codes]
    return phrases.filter(~is_duplicate), phrases_to_matches(
        phrases.filter(is_duplicate), keep_text=False
    )


def phrases_to_matches(phrases: pa.RecordBatch, keep_text: bool) -> pa.RecordBatch:
    """Convert each phrase to a match that spans all of its windows."""
    starts = phrases["start"].to_numpy()
    ends = starts + pc.binary_length(phrases["text"]).to_numpy()
    return _build_matches_batch(
        phrases["doc_id"], starts, ends, phrases["text"] if keep_text else None
    )


def serialize_buckets(batch: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize each bucket's rows into one compressed Arrow IPC block.

    Shuffled as individual rows, phrases would be four times the size of their text.
    """
    order = np.argsort(buckets, kind="stable")
    bucket_starts = run_starts(buckets[order])
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    blocks = []
    for start, end in pairwise([*bucket_starts, len(batch)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch.take(order[start:end]))
        blocks.append(sink.getvalue().to_pybytes())
    columns = {
        "bucket": buckets[order[bucket_starts]],
        "parcel": pa.array(blocks, pa.binary()),
    }
    return pa.record_batch(columns)


def deserialize_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize Arrow IPC blocks into a single record batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(block.as_buffer(), options=options)
        for block in blocks["parcel"]
    )
    return pa.concat_batches([stream.read_next_batch() for stream in streams])


def find_repeated_spans(phrases: pa.RecordBatch, settings: ParseSettings) -> Batches:
    """Yield all spans that duplicate earlier text, given every phrase for a set of triggers."""
    for batch in _iter_shared_trigger_batches(phrases, settings):
        distinct, duplicates = deduplicate_phrases(batch)
        yield duplicates
        for candidates in _iter_shared_trigger_batches(distinct, settings):
            yield _find_repeated_windows(candidates, settings)


def _iter_shared_trigger_batches(
    phrases: pa.RecordBatch, settings: ParseSettings
) -> Iterator[pa.RecordBatch]:
    """Yield phrases that share a trigger, in small batches that keep each trigger together."""
    keys = trigger_keys(phrases, settings)
    order = np.argsort(keys)
    group_sizes = np.diff(run_starts(keys[order]), append=len(keys))
    order, group_sizes = (
        order[np.repeat(group_sizes > 1, group_sizes)],
        group_sizes[group_sizes > 1],
    )
    group_starts = lengths_to_starts(group_sizes)
    batch_starts = group_starts[
        run_starts(group_starts * settings.depth // _SORT_BATCH_BYTES)
    ]
    return (
        phrases.take(order[start:end])
        for start, end in pairwise([*batch_starts, len(order)])
    )


def _find_repeated_windows(
    phrases: pa.RecordBatch, settings: ParseSettings
) -> pa.RecordBatch:
    """Sort to make equal windows adjacent, and return all but the earliest of each as spans."""
    windows = sort_windows(phrases, settings)
    positions, doc_ids = _encode_positions(phrases)
    positions = positions[windows.phrases] + windows.shifts
    first_positions = np.minimum.reduceat(
        positions, np.flatnonzero(windows.differs_from_previous)
    )
    duplicate_positions = np.sort(
        positions[
            positions > first_positions[np.cumsum(windows.differs_from_previous) - 1]
        ]
    )
    run_indices = run_starts(duplicate_positions - np.arange(len(duplicate_positions)))
    doc_ranks, starts = np.divmod(duplicate_positions[run_indices], 1 << 32)
    ends = (
        starts
        + np.diff(run_indices, append=len(duplicate_positions))
        + settings.depth
        - 1
    )
    return _build_matches_batch(doc_ids[doc_ranks], starts, ends, None)


def _encode_positions(phrases: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase positions encoded as ``doc_rank << 32 | start``, and the doc ids by rank."""
    doc_ids, doc_ranks = np.unique(phrases["doc_id"].to_numpy(), return_inverse=True)
    return doc_ranks << 32 | phrases["start"].to_numpy(), doc_ids


def _build_matches_batch(
    doc_ids: pa.Array | np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: pa.Array | None,
) -> pa.RecordBatch:
    texts = pa.nulls(len(starts)) if texts is None else texts
    columns = [
        doc_ids,
        starts.astype(np.int32),
        ends.astype(np.int32),
        texts.cast(pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "end", "text"])

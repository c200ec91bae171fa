"""Pack tokenized documents into as few training sequences as possible.

Packing is global, but the pieces are never collected on one machine: the plan is built from a
histogram of piece lengths, and each piece looks up its slot by its rank among equal-length pieces.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm import documents
from viewtrail.llm.arrays import lengths_to_segment_ids, concat_ranges
from viewtrail.llm.offsets import with_cumulative_offsets
from viewtrail.llm.packing_plan import Slot, plan_packing
from viewtrail.llm.staging import stage
from viewtrail.llm.tasks import Batches, WorkerSingleton, slice_batches, map_batches
from viewtrail.llm.token_ids import CachingEncoder
from viewtrail.llm.tokenizer_files import read_tokenizer

CAPACITY = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLICE_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and pack them into sequences of ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split, into full-length pieces and a remainder.
    Returns one row per piece, with ``doc_id``, its index ``piece``, its ``start`` in the document,
    its ``length``, the CRC-32 of its token ids as little-endian 32-bit integers, the ``ids`` if
    ``keep_ids`` is set, and its ``sequence_id`` and ``offset`` within that sequence.

    An empty text yields a one-token piece. Every row is packed, even if its id is null or
    duplicated. Invalid UTF-8 bytes are decoded as replacement characters.
    """
    texts = docs.select(
        documents.doc_id(), F.make_valid_utf8(documents.text_or_empty()).alias("text")
    )
    pieces = map_batches(
        texts,
        _tokenize_and_split,
        f"{_PIECE_SCHEMA}, ids array<int>" if keep_ids else _PIECE_SCHEMA,
        encoder=WorkerSingleton(
            docs.sparkSession, CachingEncoder, read_tokenizer(tokenizer_file)
        ),
        capacity=capacity,
        end_id=end_id,
        keep_ids=keep_ids,
    )
    return assign_piece_positions(stage(pieces), capacity)


def assign_piece_positions(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a materialized DataFrame of pieces.

    The broadcast plan has only a few slots per possible length, regardless of the number of pieces.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Slot._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Slot._fields, slots.T)))
    )

    ranked = with_cumulative_offsets(
        pieces, "rank", "length", F.lit(1), ["doc_id", "piece", "ids_crc32"]
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each sequence's pieces, and collect the pieces' ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _tokenize_and_split(
    batches: Batches,
    encoder: WorkerSingleton,
    capacity: int,
    end_id: int,
    keep_ids: bool,
) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        ids, offsets = encoder.get().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_indices = lengths_to_segment_ids(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(ids)
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])
            ],
        }
        if keep_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                piece_offsets, ids.astype(np.int32)
            )
        yield pa.record_batch(columns)

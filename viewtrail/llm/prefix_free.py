"""Prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

A trigger is a string of ``width`` bytes whose rolling hash is divisible by a modulus, and a phrase
extends to the end of the next trigger. No phrase suffix that contains the trigger is a proper
prefix of another. Two corpus suffixes can therefore be compared by their phrase suffixes in the
dictionary, with ties broken by the remainder of the parse.

Only the first ``depth`` bytes of a suffix (its window) are compared. If a window has no trigger,
the modulus is halved until it has one, which keeps phrases short even in periodic text. Equal
windows have phrases ending in the same trigger, so each trigger can be sorted independently.

A batch of phrases has the columns ``doc_id``, ``start``, ``size`` (the phrase length), and ``text``
(the phrase plus the following bytes covered by its windows).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtrail.llm.arrays import (
    run_start_mask,
    to_byte_buffer,
    lengths_to_segment_ids,
    padded_rows,
    concat_ranges,
    substrings,
)
from viewtrail.llm.hashing import rolling_hashes

_POSITION_BITS = 24

# Lookup table from a hash's top byte to how many times the modulus 256 must be halved to divide it.
_HALVINGS = np.array(
    [9 - (byte & -byte or 256).bit_length() for byte in range(256)], np.int32
)


class ParseSettings(NamedTuple):
    """The trigger length (``width``) and window length (``depth``), in bytes."""

    width: int
    depth: int


class SortedWindows(NamedTuple):
    """Windows in lexicographic order, each given as a phrase index and an offset in that phrase."""

    phrases: np.ndarray
    shifts: np.ndarray
    differs_from_previous: np.ndarray


def parse_phrases(texts: pa.RecordBatch, settings: ParseSettings) -> pa.RecordBatch:
    """Split texts into phrases. Each text needs a ``doc_id``, a ``start`` and at least one window.

    Every window starts in exactly one phrase. The batch must be smaller than 16 MB.
    """
    data, offsets = to_byte_buffer(texts["text"])
    top_bytes = (rolling_hashes(data, settings.width) >> np.uint64(56)).view(np.int64)
    priorities = _HALVINGS[top_bytes] << _POSITION_BITS | np.arange(
        len(top_bytes), dtype=np.int32
    )
    triggers = _sliding_minimum(priorities, settings.depth - settings.width + 1)

    is_phrase_start = run_start_mask(triggers)
    is_phrase_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_phrase_start)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(triggers)) + settings.depth - 1,
        offsets[text_indices + 1],
    )
    has_full_window = ends - starts >= settings.depth
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    text_indices = text_indices[has_full_window]
    sizes = triggers[starts] % (1 << _POSITION_BITS) + settings.width - starts
    doc_offsets = (
        texts["start"].to_numpy()[text_indices] + starts - offsets[text_indices]
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(text_indices),
            "start": doc_offsets.astype(np.int32),
            "size": sizes.astype(np.int16),
            "text": substrings(data, starts, ends - starts),
        }
    )


def extract_triggers(phrases: pa.RecordBatch, settings: ParseSettings) -> np.ndarray:
    """Return the trigger that ends each phrase, as one row of bytes per phrase."""
    data, offsets = to_byte_buffer(phrases["text"])
    starts = offsets[:-1] + phrases["size"].to_numpy() - settings.width
    return padded_rows(data, starts, settings.width)


def sort_windows(phrases: pa.RecordBatch, settings: ParseSettings) -> SortedWindows:
    """Sort all windows lexicographically, ranking each distinct phrase's suffixes only once."""
    data, offsets = to_byte_buffer(phrases["text"])
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    sizes = phrases["size"].to_numpy()
    n_windows = lengths - settings.depth + 1
    phrase_indices = lengths_to_segment_ids(n_windows)
    window_offsets = concat_ranges(0, n_windows)

    encoded_phrases = substrings(data, starts, sizes).dictionary_encode()
    dictionary, entry_offsets = to_byte_buffer(encoded_phrases.dictionary)
    dictionary_positions = (
        entry_offsets[encoded_phrases.indices.to_numpy()][phrase_indices]
        + window_offsets
    )
    dictionary_ranks = suffix_ranks(dictionary, entry_offsets)[dictionary_positions]

    lookahead_ranks = _prefix_ranks(substrings(data, starts + sizes, lengths - sizes))
    parse_ranks = lookahead_ranks[
        phrase_indices, settings.depth - sizes[phrase_indices] + window_offsets
    ]

    ranks = dictionary_ranks * len(phrases) + parse_ranks
    order = np.argsort(ranks)
    return SortedWindows(
        phrase_indices[order], window_offsets[order], run_start_mask(ranks[order])
    )


def suffix_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the strings' inverse suffix array by prefix doubling. Equal suffixes share a rank."""
    lengths = np.diff(offsets)
    suffix_lengths = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    ranks = data.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < lengths.max():
        next_ranks = np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
        )
        ranks = ranks * (ranks.max() + 1) + next_ranks
        prefix_length = 2 * prefix_length
        if ranks.max() >= 1 << 31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
    return ranks


def _prefix_ranks(strings: pa.Array) -> np.ndarray:
    """Return the rank of every prefix of every string, indexed by string and prefix length."""
    order = pc.sort_indices(strings).to_numpy()
    data, offsets = to_byte_buffer(strings)
    lengths = np.diff(offsets)[order]
    rows = padded_rows(data, offsets[order], lengths.max() + 1)
    is_mismatch = rows[1:] != rows[:-1]
    is_mismatch[np.arange(len(is_mismatch)), np.minimum(lengths[1:], lengths[:-1])] = (
        True
    )
    lcp_lengths = is_mismatch.argmax(axis=1)
    ranks = np.zeros(rows.shape, np.int32)
    ranks[order[1:]] = np.cumsum(
        lcp_lengths[:, None] < np.arange(rows.shape[1]), axis=0, dtype=np.int32
    )
    return ranks


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values

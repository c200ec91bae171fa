"""Vectorized word splitting over a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtrail.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

# Lookup table that is true for every byte except ASCII whitespace.
IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


class ByteRuns(NamedTuple):
    """Start and end offsets of byte runs, and the number of runs per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each run."""
        return lengths_to_segment_ids(self.counts)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> ByteRuns:
    """Find the maximal runs of true values in ``mask`` within each text delimited by ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return ByteRuns(starts, ends, np.diff(np.searchsorted(starts, offsets)))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, as bytes, and the word count of each text."""
    data, offsets = to_byte_buffer(texts)
    word_mask = IS_WORD_BYTE[data]
    runs = find_runs(word_mask, offsets)
    return (
        from_byte_buffer(data[word_mask], lengths_to_offsets(runs.ends - runs.starts)),
        runs.counts,
    )

"""MinHash LSH band hashes and exact Jaccard similarity over word n-grams (shingles)."""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from viewtrail.llm.arrays import (
    run_start_mask,
    factorize,
    to_byte_buffer,
    lengths_to_segment_ids,
    concat_ranges,
    mix_bits,
    lengths_to_starts,
)
from viewtrail.llm.hashing import odd_multipliers, row_hashes, span_hashes
from viewtrail.llm.words import IS_WORD_BYTE, find_runs, split_words

_MAX_MATRIX_CELLS = 1 << 22


class LshBanding(NamedTuple):
    """LSH parameters: two texts are candidates if all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def compute_band_hashes(
    texts: pa.Array, ngram_size: int, banding: LshBanding
) -> np.ndarray:
    """Hash each band of each text's MinHash signature, returning one row per text."""
    data, offsets = to_byte_buffer(texts)
    words = find_runs(IS_WORD_BYTE[data], offsets)
    ngrams, counts = _build_ngrams(
        mix_bits(span_hashes(data, words.starts, words.ends)), words.counts, ngram_size
    )
    ngram_hashes = row_hashes(ngrams).astype(np.uint32)
    starts = lengths_to_starts(counts)
    multipliers = odd_multipliers(banding.bands * banding.rows).astype(np.uint32)
    minhashes = np.array(
        [
            np.minimum.reduceat(ngram_hashes * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    return row_hashes(minhashes.T.reshape(len(texts), *banding).astype(np.uint64)).view(
        np.int64
    )


def jaccard_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Compute the exact n-gram Jaccard similarity of each ``left`` text to each ``right`` text."""
    words, counts = split_words(texts)
    ngrams, counts = _build_ngrams(factorize(words) + 1, counts, ngram_size)
    ngram_type = pa.binary(ngrams[0].nbytes)
    buffer = pa.py_buffer(ngrams)
    ngram_ids = factorize(
        pa.Array.from_buffers(ngram_type, len(ngrams), [None, buffer])
    )
    flat_indices = np.sort(
        ngram_ids.astype(np.int64) * len(texts) + lengths_to_segment_ids(counts)
    )
    ngram_ids, text_indices = np.divmod(
        flat_indices[run_start_mask(flat_indices)], len(texts)
    )
    set_sizes = np.bincount(text_indices)

    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    columns = np.cumsum(run_start_mask(ngram_ids[is_shared])) - 1
    text_indices = text_indices[is_shared]
    n_columns = columns.max(initial=0) + 1
    block_width = min(n_columns, _MAX_MATRIX_CELLS // len(texts) + 1)
    intersection_sizes = np.zeros((len(left), len(right)))
    for block_start in range(0, n_columns, block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        has_ngram = np.zeros((len(texts), block_width), np.float32)
        has_ngram[text_indices[block], columns[block] - block_start] = 1
        intersection_sizes += has_ngram[left] @ has_ngram[right].T
    similarity = intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
    return np.where(left[:, None] == right, 1.0, similarity)


def _build_ngrams(
    words: np.ndarray, counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per n-gram and the n-gram count per text. Short texts are zero-padded."""
    padded_counts = np.maximum(counts, ngram_size)
    padded = np.zeros(padded_counts.sum(), words.dtype)
    padded[concat_ranges(lengths_to_starts(padded_counts), counts)] = words
    windows = np.lib.stride_tricks.sliding_window_view(padded, ngram_size)
    return (
        windows[
            concat_ranges(
                lengths_to_starts(padded_counts), padded_counts - ngram_size + 1
            )
        ],
        padded_counts - ngram_size + 1,
    )

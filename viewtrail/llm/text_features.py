"""Feature hashing of whole texts for linear models.

Vocabulary features (each lower-cased word and its stems) are binary, so a single informative word
matters in a text of any length. Style features (token shapes including punctuation, and
consecutively repeated words) are weighted by their relative frequency in the text.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from viewtrail.llm.arrays import run_start_mask, to_byte_buffer, mix_bits
from viewtrail.llm.hashing import span_hashes
from viewtrail.llm.words import IS_WORD_BYTE, find_runs

_BYTES = bytes(range(256))
_LOWER_CASE = np.frombuffer(_BYTES.lower(), np.uint8)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in _BYTES])
_REPEATED_WORD_HASH = np.uint64(1)
_STEM_LENGTHS = (4, 5, 7, 9)
_STYLE_WEIGHT = 100.0


def _get_byte_shape(byte: int) -> int:
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_BYTE_SHAPES = np.array([_get_byte_shape(byte) for byte in _BYTES], np.uint8)


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, n_columns
        )

    def where(self, mask: np.ndarray) -> Self:
        """Return a matrix with only the entries selected by ``mask``."""
        return type(self)(
            self.n_rows, self.rows[mask], self.columns[mask], self.values[mask]
        )


def extract_hashed_features(texts: pa.Array, bits: int) -> CooMatrix:
    """Return a sparse feature matrix with one row per text and ``2 ** bits`` columns."""
    data, offsets = to_byte_buffer(texts)
    words = find_runs(_IS_LETTER[data], offsets)
    lower_case = _LOWER_CASE[data]
    stem_ends = (
        np.minimum(words.ends, words.starts + length) for length in _STEM_LENGTHS
    )
    vocab_hashes = span_hashes(
        lower_case, words.starts, np.stack([words.ends, *stem_ends])
    )
    vocab_indices, _ = _count_features(words.owners, vocab_hashes, bits)

    token_rows, shape_hashes = _hash_token_shapes(data, offsets)
    repeated_word_rows = words.owners[~run_start_mask(vocab_hashes[0], words.owners)]
    style_rows = np.concatenate([token_rows, repeated_word_rows])
    style_hashes = np.concatenate(
        [~shape_hashes, np.full(len(repeated_word_rows), _REPEATED_WORD_HASH)]
    )
    style_indices, counts = _count_features(style_rows, style_hashes, bits)
    frequencies = counts / np.bincount(style_rows)[style_indices >> bits]

    rows, columns = np.divmod(np.concatenate([vocab_indices, style_indices]), 1 << bits)
    values = np.concatenate([np.ones(len(vocab_indices)), _STYLE_WEIGHT * frequencies])
    return CooMatrix(len(texts), rows, columns, values)


def _hash_token_shapes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's text index and shape hash. For example, 'Hello,' has the shape 'Aa,'."""
    shapes = _BYTE_SHAPES[data]
    is_run_start = run_start_mask(shapes)
    is_run_start[offsets[offsets < len(data)]] = True
    run_starts = np.flatnonzero(is_run_start)
    tokens = find_runs(
        IS_WORD_BYTE[shapes[run_starts]], np.searchsorted(run_starts, offsets)
    )
    return tokens.owners, span_hashes(shapes[run_starts], tokens.starts, tokens.ends)


def _count_features(
    rows: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row-major matrix indices that features hash to, and their counts."""
    columns = (mix_bits(hashes) >> np.uint64(64 - bits)).astype(np.int64)
    return np.unique(rows << bits | columns, return_counts=True)

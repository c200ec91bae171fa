"""Vectorized 64-bit hashing of many short sequences.

Byte ranges use Karp-Rabin hashes, computed from two prefix sums regardless of the range's length.
Only the high bits of these hashes are well mixed.
"""

import numpy as np

from viewtrail.llm.arrays import mix_bits

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STRIDE = 1024


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range ``[start, end)``."""
    sums = _prefix_sums(data)
    return (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(sums))[starts]


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    sums = _prefix_sums(data)
    hashes = sums[width:] - sums[:-width]
    hashes *= _powers(_BASE_INVERSE, len(hashes))
    return hashes


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash an array of unsigned integers along its last axis."""
    return mix_bits(np.einsum("...i,i", rows, odd_multipliers(rows.shape[-1])))


def odd_multipliers(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudorandom sequence of odd numbers."""
    return mix_bits(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    terms = _powers(_BASE, len(data) + 1)
    terms[1:] *= data
    return np.cumsum(terms, out=terms)


def _powers(base: int, count: int) -> np.ndarray:
    """Compute the first ``count`` powers of ``base`` as an outer product of two short sequences."""
    unit_powers = _geometric_sequence(base, _STRIDE)
    stride_powers = _geometric_sequence(
        pow(base, _STRIDE, 1 << 64), count // _STRIDE + 1
    )
    return np.multiply.outer(stride_powers, unit_powers).ravel()[:count]


def _geometric_sequence(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)

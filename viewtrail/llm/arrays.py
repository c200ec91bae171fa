"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return lengths_to_offsets(lengths)[:-1]


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - lengths_to_starts(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(run_start_mask(*keys))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, and their offsets. Strings must be non-null."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping slices of a byte array as an Arrow binary array."""
    width = int(lengths.max(initial=1))
    rows = padded_rows(data, starts, width)
    substring_bytes = rows[
        np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    ]
    return from_byte_buffer(substring_bytes, lengths_to_offsets(lengths))


def padded_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix of ``width`` bytes per start offset, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy()

"""Vectorized execution of a token-counting transducer over a batch of texts.

Texts are split into short chunks, which are processed in lockstep, one byte per vector operation.
This yields a state map for each chunk, from each possible entry state to the exit state and the
number of tokens emitted. Maps compose associatively, so a parallel prefix scan combines them
into totals (Mytkowicz et al., "Data-parallel finite-state machines", 2014).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtrail.llm.arrays import (
    to_byte_buffer,
    lengths_to_segment_ids,
    padded_rows,
    concat_ranges,
    lengths_to_starts,
)
from viewtrail.llm.byte_bpe import END, ByteBpeMachine

CHUNK_BYTES = 192
MAX_STATES = 250_000

_CONTEXT_BYTES = 16
_START_STATE = 0
_LOW_32_BITS_MASK = (1 << 32) - 1


class Transducer:
    """Array-backed transition table that stores the number of tokens each transition emits.

    Texts reach only a small fraction of all states, so transitions are compiled lazily on first
    use. A byte's high nibble selects one of the state's blocks, and its low nibble a cell in that
    block. Block 0 and cell value 0 are sentinels for transitions that are not yet compiled.
    """

    def __init__(
        self, merges: list[tuple[bytes, bytes]], max_states: int = MAX_STATES
    ) -> None:
        self._machine = ByteBpeMachine(merges)
        self._max_states = max_states
        self._forget()

    def trim(self) -> None:
        """Reset the tables if they exceed ``max_states``. A reset invalidates existing state ids."""
        if len(self._states) > self._max_states:
            self._forget()

    def run(
        self, states: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of bytes from its entry state, and return the exit states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(rows.T):
            cells = self._look_up(states, symbols)
            if not cells.all():
                misses = np.flatnonzero(cells == 0)
                for state, symbol in set(
                    zip(states[misses].tolist(), symbols[misses].tolist())
                ):
                    self._compile(state, symbol)
                cells[misses] = self._look_up(states[misses], symbols[misses])
            states = cells >> 32
            token_counts += cells & _LOW_32_BITS_MASK
        return states, token_counts - rows.shape[1]

    def _look_up(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._cells.take(
            self._blocks.take(states << 4 | symbols >> 4) | symbols & 15
        )

    def _compile(self, state: int, symbol: int) -> None:
        next_state, token_count = self._machine.step(self._states[state], symbol)
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
            self._blocks = _ensure_capacity(self._blocks, 16 * len(self._states))
        block_index = state << 4 | symbol >> 4
        if not self._blocks[block_index]:
            self._blocks[block_index] = self._used_cells
            self._used_cells += 16
            self._cells = _ensure_capacity(self._cells, self._used_cells)
        self._cells[self._blocks[block_index] | symbol & 15] = (
            self._numbers[next_state] << 32 | token_count + 1
        )

    def _forget(self) -> None:
        self._states, self._numbers = [self._machine.start], {
            self._machine.start: _START_STATE
        }
        self._blocks, self._cells = np.zeros(16, np.int32), np.zeros(16, np.int64)
        self._used_cells = 16


class StateMaps(NamedTuple):
    """State map entries of all chunks as parallel arrays, sorted by ``chunk << 32 | entry state``."""

    keys: np.ndarray
    exits: np.ndarray
    tokens: np.ndarray

    def next_keys(self) -> np.ndarray:
        """Return the key of each entry's successor in the next chunk."""
        return (self.keys >> 32) + 1 << 32 | self.exits


def count_tokens(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Return the number of tokens the transducer emits for each text.

    Each chunk is first run speculatively from the state predicted by the bytes just before it.
    That is the only possible entry state unless the chunk boundary lies deep inside a long
    pre-token. Whenever the scan reaches a different state, it is added to the chunk's map.
    """
    transducer.trim()
    chunks, is_last = _split_into_chunks(texts, chunk_bytes)
    contexts = np.roll(chunks[:, -_CONTEXT_BYTES:], 1, axis=0)
    predicted_states, _ = transducer.run(np.full(len(chunks), _START_STATE), contexts)
    predicted_keys = np.arange(len(chunks)) << 32 | predicted_states
    maps = StateMaps(predicted_keys, *transducer.run(predicted_states, chunks))
    while True:
        reached, token_counts = _scan_state_maps(
            maps, is_last, np.searchsorted(maps.keys, predicted_keys)
        )
        unresolved = reached[~is_last[maps.keys[reached] >> 32]]
        if not len(unresolved):
            return token_counts[np.roll(is_last, 1)]
        missing_keys = np.setdiff1d(
            _share_states_by_context(maps.next_keys()[unresolved], contexts), maps.keys
        )
        new_entries = (
            missing_keys,
            *transducer.run(
                missing_keys & _LOW_32_BITS_MASK, chunks[missing_keys >> 32]
            ),
        )
        insert_indices = np.searchsorted(maps.keys, missing_keys)
        maps = StateMaps(
            *(
                np.insert(old, insert_indices, new)
                for old, new in zip(maps, new_entries)
            )
        )


def _split_into_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per chunk and a mask of each text's last chunk, padded with at least one END."""
    data, offsets = to_byte_buffer(texts)
    n_chunks = np.diff(offsets) // chunk_bytes + 1
    text_indices = lengths_to_segment_ids(n_chunks)
    starts = offsets[text_indices] + concat_ranges(0, n_chunks) * chunk_bytes
    remaining_bytes = offsets[text_indices + 1] - starts
    chunks = padded_rows(data, starts, chunk_bytes)
    is_last = remaining_bytes < chunk_bytes
    chunks[is_last] = np.where(
        np.arange(chunk_bytes) < remaining_bytes[is_last, None], chunks[is_last], END
    )
    return chunks, is_last


def _scan_state_maps(
    maps: StateMaps, is_last: np.ndarray, start_entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the furthest entry each start entry reaches within its text, and the total token count.

    Uses pointer jumping: each pass composes every map with its successor, doubling its span.
    """
    indices = np.arange(len(maps.keys))
    next_keys = maps.next_keys()
    successors = np.minimum(np.searchsorted(maps.keys, next_keys), indices[-1])
    has_successor = (maps.keys[successors] == next_keys) & ~is_last[maps.keys >> 32]
    reached = np.where(has_successor, successors, indices)
    token_counts = maps.tokens * has_successor
    while has_successor[reached].any():
        reached, token_counts = reached[reached], token_counts + token_counts[reached]
    return reached[start_entries], (token_counts + maps.tokens[reached])[start_entries]


def _share_states_by_context(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Propagate entry states to all chunks with the same context, so periodic text converges fast."""
    packed_contexts = contexts.view(f"V{contexts.shape[1]}").ravel()
    _, group_ids, group_sizes = np.unique(
        packed_contexts, return_inverse=True, return_counts=True
    )
    target_groups, states = np.divmod(
        np.unique(group_ids[keys >> 32] << 32 | keys & _LOW_32_BITS_MASK), 1 << 32
    )
    chunk_indices = np.argsort(group_ids)[
        concat_ranges(
            lengths_to_starts(group_sizes)[target_groups], group_sizes[target_groups]
        )
    ]
    return chunk_indices << 32 | np.repeat(states, group_sizes[target_groups])


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    return table if len(table) >= size else np.pad(table, (0, size // 4 + 16))

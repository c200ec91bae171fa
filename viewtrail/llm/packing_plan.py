"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a length histogram.

Pieces of equal length are interchangeable, as are sequences containing the same piece lengths. The
plan therefore run-length encodes both, so its size and running time depend on the capacity rather
than on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np

from viewtrail.llm.arrays import run_starts
from viewtrail.llm.configurations import solve_configuration_lp

LENGTH_GROUPS = 512
SMALL_PIECE_FRACTION = 1 / 3


class Slot(NamedTuple):
    """The placement of pieces of one length whose ranks are in ``[first_rank, end_rank)``.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` pieces at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


class _SequenceGroup(NamedTuple):
    """``count`` sequences with the same layout, given as (length, number of pieces) pairs."""

    count: int
    room: int
    content: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, n_pieces: int = 1) -> Self:
        content = (*self.content, (length, n_pieces))
        return self._replace(room=self.room - length * n_pieces, content=content)


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = LENGTH_GROUPS,
    small_share: float = SMALL_PIECE_FRACTION,
) -> list[Slot]:
    """Assign every piece a slot, given a histogram of piece lengths from 1 to ``capacity``.

    Pieces longer than ``small_share`` of the capacity are sorted into ``groups`` of equal
    cardinality and rounded up to their group's maximum length. The rounded sizes are packed by
    linear programming, then replaced with the actual pieces. The rest are packed by best-fit
    decreasing: small pieces, full-length pieces, and those left over from rounding down the
    fractional LP solution.
    """
    large_counts = {
        n: count
        for n, count in histogram.items()
        if small_share * capacity < n < capacity
    }
    seq_groups = (
        list(_pack_large_pieces(large_counts, capacity, groups)) if large_counts else []
    )
    remaining_counts = Counter(histogram)
    for seq_group in seq_groups:
        for length, n_pieces in seq_group.content:
            remaining_counts[length] -= n_pieces * seq_group.count
    return list(_slots(_pack_best_fit(seq_groups, remaining_counts, capacity)))


def _pack_large_pieces(
    histogram: Mapping[int, int], capacity: int, groups: int
) -> Iterator[_SequenceGroup]:
    lengths, counts = np.array(sorted(histogram.items(), reverse=True)).T
    end_ranks = np.cumsum(counts)

    def length_at(ranks: np.ndarray) -> np.ndarray:
        return lengths[np.searchsorted(end_ranks, ranks, side="right")]

    group_starts = np.arange(0, end_ranks[-1], -(-end_ranks[-1] // groups))
    group_starts = group_starts[run_starts(length_at(group_starts))]
    group_ends = np.append(group_starts[1:], end_ranks[-1])
    solution = solve_configuration_lp(
        length_at(group_starts), group_ends - group_starts, capacity
    )

    for configuration, n_bins in zip(*solution):
        used_groups = np.flatnonzero(configuration)
        count = min(
            int(n_bins + 1e-6),
            *((group_ends - group_starts)[used_groups] // configuration[used_groups])
        )
        if not count:
            continue
        # Fill each position in the configuration with its group's next pieces, one per sequence.
        ranks = np.concatenate(
            [group_starts[g] + count * np.arange(configuration[g]) for g in used_groups]
        )
        group_starts += count * configuration
        boundaries = np.unique(
            np.clip(np.append(end_ranks[:, None] - ranks, 0), 0, count)
        )
        for start, size in zip(boundaries, np.diff(boundaries).tolist()):
            seq_group = _SequenceGroup(size, capacity)
            for length in length_at(ranks + start).tolist():
                seq_group = seq_group.adding(length)
            yield seq_group


def _pack_best_fit(
    seq_groups: list[_SequenceGroup], piece_counts: Counter, capacity: int
) -> list[_SequenceGroup]:
    """Pack pieces by best-fit decreasing.

    The best-fit sequence remains the best fit until it runs out of space, so it takes as many
    pieces of one length as it can hold in a single step.
    """
    by_free_space: list[list[_SequenceGroup]] = [[] for _ in range(capacity + 1)]
    for seq_group in [*seq_groups, _SequenceGroup(piece_counts.total(), capacity)]:
        by_free_space[seq_group.room].append(seq_group)
    for length, remaining in sorted(piece_counts.items(), reverse=True):
        while remaining:
            best_fit = next(bucket for bucket in by_free_space[length:] if bucket).pop()
            per_sequence = min(best_fit.room // length, remaining)
            filled = best_fit._replace(
                count=min(best_fit.count, remaining // per_sequence)
            ).adding(length, per_sequence)
            for seq_group in (
                filled,
                best_fit._replace(count=best_fit.count - filled.count),
            ):
                if seq_group.count:
                    by_free_space[seq_group.room].append(seq_group)
            remaining -= per_sequence * filled.count
    return [seq_group for bucket in by_free_space[:capacity] for seq_group in bucket]


def _slots(seq_groups: list[_SequenceGroup]) -> Iterator[Slot]:
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for seq_group in seq_groups:
        offset = 0
        for length, n_pieces in seq_group.content:
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * seq_group.count
            yield Slot(
                length, first_rank, next_rank[length], first_sequence, offset, n_pieces
            )
            offset += n_pieces * length
        first_sequence += seq_group.count

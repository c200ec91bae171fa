"""Solve the bin packing configuration LP by column generation (Gilmore and Gomory, 1961).

A configuration is the number of items of each size in one bin. The simplex basis holds one
configuration per size, and a knapsack pricing subproblem selects the entering column.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_TOLERANCE = 1e-9
_RELATIVE_GAP = 1e-4
_MAX_PIVOTS_PER_SIZE = 20


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations, one per row, and the fractional bin counts that cover the demands.

    Stops once the dual bound proves the total is within half a bin, or 0.01%, of the optimum. Every
    iterate is feasible, so hitting the pivot limit may use extra bins but never drops items.
    """
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inverse @ demands
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        duals = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, duals, capacity)
        gap = 1 - 1 / (duals @ entering)
        if gap <= max(_RELATIVE_GAP, 0.5 / bin_counts.sum()):
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], configurations[leaving] = pivot_row, entering
        bin_counts = np.maximum(basis_inverse @ demands, 0)
    return configurations, bin_counts


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value configuration (unbounded knapsack, by dynamic programming).

    ``tables[k][capacity + remaining]`` is the best value of up to k items in the remaining space,
    or -inf if that is negative. A dummy item with zero size and value represents taking nothing.
    """
    max_items = capacity // sizes.min()
    sizes = np.append(sizes, 0)
    values = np.append(values, 0)
    infeasible = np.full(capacity, -np.inf)
    tables = [np.append(infeasible, np.zeros(capacity + 1))]
    while len(tables) < max_items:
        shifted = sliding_window_view(tables[-1], capacity + 1)[capacity - sizes]
        shifted += values[:, None]
        tables.append(np.append(infeasible, shifted.max(axis=0)))

    item_counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    for table in reversed(tables):
        item = np.argmax(values + table[capacity + remaining - sizes])
        item_counts[item] += 1
        remaining -= sizes[item]
    return item_counts[:-1]

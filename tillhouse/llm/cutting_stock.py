"""Column generation solver for the cutting-stock problem over a histogram of lengths.

A pattern specifies how many pieces of each length share a sequence. The linear program determines
how often to use each pattern to pack all pieces into the fewest sequences (Gilmore and Gomory
1961). It has one row per distinct length, so its size depends on the sequence capacity and
not on the number of pieces.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops at this relative gap to the lower bound, or after this many
# pricing passes. Both affect only the amount of padding: every piece is always packed.
TOLERANCE = 1e-3
PRICING_PASSES = 60

_COLUMNS_PER_PASS = 64
_EPSILON = 1e-7


class Pattern(NamedTuple):
    """A layout for ``uses`` sequences, each holding ``pieces[length]`` pieces of each length."""

    pieces: dict[int, int]
    uses: int


def solve(
    demand: Mapping[int, int],
    capacity: int,
    tolerance: float = TOLERANCE,
    pricing_passes: int = PRICING_PASSES,
) -> list[Pattern]:
    """Return patterns that together pack exactly ``demand[length]`` pieces of each length."""
    if not demand:
        return []
    if not 0 < min(demand) <= max(demand) <= capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    lengths = np.array(sorted(demand, reverse=True))
    counts = np.array([demand[length] for length in lengths], np.int64)
    basis, uses = _solve_lp_relaxation(
        lengths, counts, capacity, tolerance, pricing_passes
    )
    return [
        Pattern(
            {int(lengths[row]): int(pattern[row]) for row in np.flatnonzero(pattern)},
            n_uses,
        )
        for pattern, n_uses in _round_solution(basis, uses, lengths, counts, capacity)
    ]


def _solve_lp_relaxation(
    lengths: np.ndarray,
    counts: np.ndarray,
    capacity: int,
    tolerance: float,
    pricing_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run revised simplex and return the basis (one pattern per row) and fractional use counts."""
    basis, inverse, uses = _build_greedy_basis(lengths, counts, capacity)
    dual_prices = inverse.sum(axis=0)
    lower_bound = counts.astype(float) @ lengths / capacity
    for _ in range(pricing_passes):
        columns, max_pattern_value = _find_best_patterns(lengths, dual_prices, capacity)
        # Scaling the prices so that no pattern's value exceeds 1 gives a dual-feasible solution.
        lower_bound = max(lower_bound, uses.sum() / max_pattern_value)
        if uses.sum() - lower_bound <= max(tolerance * lower_bound, 0.5):
            break
        for column in columns:
            rows = np.flatnonzero(column)
            gain = dual_prices[rows] @ column[rows] - 1
            if gain <= _EPSILON:
                continue
            direction = inverse[:, rows] @ column[rows]
            candidate_rows = np.flatnonzero(direction > _EPSILON)
            leaving_row = candidate_rows[
                np.argmin(uses[candidate_rows] / direction[candidate_rows])
            ]
            step = uses[leaving_row] / direction[leaving_row]
            pivot_row = inverse[leaving_row] / direction[leaving_row]
            nonzero_rows = np.flatnonzero(direction)
            nonzero_cols = np.flatnonzero(pivot_row)
            inverse[np.ix_(nonzero_rows, nonzero_cols)] -= np.outer(
                direction[nonzero_rows], pivot_row[nonzero_cols]
            )
            uses = np.maximum(uses - step * direction, 0)
            inverse[leaving_row], basis[leaving_row], uses[leaving_row] = (
                pivot_row,
                column,
                step,
            )
            dual_prices -= gain * pivot_row
    return basis, uses


def _find_best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> tuple[list[np.ndarray], float]:
    """Solve the unbounded knapsack pricing problem; return patterns and the maximum value.

    A single dynamic programming table over all capacities gives the best pattern containing each
    length, so one pass produces many candidate columns.
    """
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = np.maximum(dual_prices, 0)
    row_by_length = {
        int(length): row for row, length in enumerate(lengths) if dual_prices[row] > 0
    }
    best_values = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for free_capacity in range(1, capacity + 1):
        candidate_values = (
            price_by_length[free_capacity:0:-1] + best_values[:free_capacity]
        )
        remainder = int(candidate_values.argmax())
        best_values[free_capacity], last_piece[free_capacity] = (
            candidate_values[remainder],
            free_capacity - remainder,
        )
    pattern_values = dual_prices + best_values[capacity - lengths]
    patterns = []
    for row in np.argsort(-pattern_values, kind="stable")[:_COLUMNS_PER_PASS]:
        pattern = np.zeros(len(lengths), np.int32)
        pattern[row], free_capacity = 1, capacity - int(lengths[row])
        while free_capacity:
            if last_piece[free_capacity] in row_by_length:
                pattern[row_by_length[last_piece[free_capacity]]] += 1
            free_capacity -= last_piece[free_capacity]
        patterns.append(pattern)
    return patterns, best_values[capacity]


def _build_greedy_basis(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial feasible basis, its inverse and the use count of each pattern.

    Each pattern exhausts the demand for one length, so the basis is triangular and can be
    inverted by substitution.
    """
    size = len(lengths)
    basis = np.zeros((size, size), np.int32)
    inverse = np.zeros((size, size))
    uses = np.zeros(size)
    remaining_demand = counts.astype(float)
    supply = np.full(size, capacity)
    for basis_idx in range(size):
        basis[basis_idx] = pattern = _pack_longest_first(lengths, supply, capacity)
        rows = np.flatnonzero(pattern)
        exhausted_row = rows[np.argmin(remaining_demand[rows] / pattern[rows])]
        uses[basis_idx] = remaining_demand[exhausted_row] / pattern[exhausted_row]
        remaining_demand[rows] = np.maximum(
            remaining_demand[rows] - uses[basis_idx] * pattern[rows], 0
        )
        supply[exhausted_row], inverse[basis_idx, exhausted_row] = (
            0,
            1 / pattern[exhausted_row],
        )
        for prev_idx in np.flatnonzero(basis[:basis_idx, exhausted_row]):
            inverse[basis_idx] -= (
                basis[prev_idx, exhausted_row]
                / pattern[exhausted_row]
                * inverse[prev_idx]
            )
    return basis, inverse, uses


def _pack_longest_first(
    lengths: np.ndarray, supply: np.ndarray, capacity: int
) -> np.ndarray:
    """Fill one sequence with the longest pieces that fit, using at most ``supply`` per length."""
    pattern = np.zeros(len(lengths), np.int32)
    free_capacity = capacity
    while (can_fit := (lengths <= free_capacity) & (pattern < supply)).any():
        row = can_fit.argmax()
        pattern[row] = min(supply[row], free_capacity // lengths[row])
        free_capacity -= pattern[row] * lengths[row]
    return pattern


def _round_solution(
    basis: np.ndarray,
    uses: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    capacity: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Round the use counts down, then pack the few remaining pieces longest first."""
    remaining_demand = counts.copy()

    def apply_pattern(pattern: np.ndarray, max_uses: float) -> int:
        rows = np.flatnonzero(pattern)
        n_uses = int(min(max_uses, (remaining_demand[rows] // pattern[rows]).min()))
        remaining_demand[rows] -= n_uses * pattern[rows].astype(np.int64)
        return n_uses

    for pattern, fractional_uses in zip(basis, uses):
        if n_uses := apply_pattern(pattern, fractional_uses + _EPSILON):
            yield pattern, n_uses
    while remaining_demand.any():
        pattern = _pack_longest_first(lengths, remaining_demand, capacity)
        yield pattern, apply_pattern(pattern, np.inf)

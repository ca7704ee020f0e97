"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a length histogram.

Pieces of equal length are interchangeable, so a plan maps runs of pieces to runs of sequences.
Its size and cost depend on the sequence capacity, not on the number of pieces.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Every LP basis is a valid packing, so hitting the pivot limit can only reduce packing efficiency.
_PIVOTS_PER_SIZE = 100


class Placement(NamedTuple):
    """A run of equal-length pieces, assigned to consecutive sequences at the same start offset.

    Ranks are zero-based over all pieces, in ascending order of length.
    """

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_packing(
    counts: np.ndarray, groups: int, max_small_length: int
) -> list[Placement]:
    """Plan placements for ``counts[n]`` pieces of each length ``n``.

    The sequence capacity is the last index of ``counts``.
    """
    capacity = len(counts) - 1
    large_counts = counts[:capacity] * (np.arange(capacity) > max_small_length)
    sizes, demands = round_up_in_groups(large_counts, groups)
    lower_bounds = dict(zip(sizes.tolist(), [max_small_length, *sizes.tolist()]))
    state = _PackingState(counts)
    for slots, num_sequences in sorted(
        solve_configuration_lp(sizes, demands, capacity), reverse=True
    ):
        state.substitute(slots, num_sequences, lower_bounds)
    for length in range(capacity, 0, -1):
        state.best_fit(length)
    return state.placements


def round_up_in_groups(
    counts: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted pieces into equal-cardinality groups and round lengths up to the group maximum.

    Returns the distinct rounded sizes and the number of pieces of each size.
    """
    total = int(counts.sum())
    group_ends = np.arange(total, 0, -max(1, -(-total // groups)))[::-1]
    sizes, size_indices = np.unique(
        counts.cumsum().searchsorted(group_ends), return_inverse=True
    )
    return sizes, np.bincount(size_indices, np.diff(group_ends, prepend=0))


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield the slot sizes and sequence count of each configuration in the solution.

    Solves the Gilmore-Gomory configuration LP by column generation and rounds the solution down,
    which leaves less than one sequence per size unplanned.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Equal demands tie in every ratio test. Perturb them to keep the simplex method from cycling.
    solution = basis_inv @ (
        demands + 1e-4 * np.random.default_rng(0).random(len(sizes))
    )
    candidates = basis.copy()
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        if (values := candidates @ dual_prices).max() <= 1 + _TOLERANCE:
            candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
            if (values := candidates @ dual_prices).max() <= 1 + _TOLERANCE:
                break
        entering = candidates[values.argmax()]
        direction = basis_inv @ entering
        eligible_rows = (direction > _TOLERANCE).nonzero()[0]
        leaving = eligible_rows[
            (solution[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        nonzero_rows = (np.abs(direction) > _TOLERANCE**2).nonzero()[0]
        solution = np.maximum(solution - step * direction, 0)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        basis[leaving], basis_inv[leaving], solution[leaving] = (
            entering,
            pivot_row,
            step,
        )
    for configuration, count in zip(
        basis.astype(int), (solution + 0.01).astype(np.int64).tolist()
    ):
        if count:
            yield sizes.repeat(configuration)[::-1].tolist(), count


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the highest-value knapsack configuration that includes it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.zeros(capacity + 1, int)
    for block_start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(block_start, min(block_start + sizes[0], capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(residuals >= 0, best_value[residuals] + dual_prices, 0)
        best_value[capacities], best_item[capacities] = values.max(axis=1).clip(
            0
        ), values.argmax(axis=1)
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := (best_value[capacities] > 0).nonzero()[0]):
        items = best_item[capacities[active_rows]]
        configurations[active_rows, items] += 1
        capacities[active_rows] -= sizes[items]
    return configurations


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    first: int
    sequences: int
    room: int


class _PackingState:
    """Tracks placements, unplaced pieces and open sequences indexed by remaining capacity."""

    def __init__(self, counts: np.ndarray) -> None:
        self.placements: list[Placement] = []
        self._capacity = len(counts) - 1
        self._waiting = counts.tolist()
        self._rank_ends = counts.cumsum().tolist()
        self._by_room: list[list[_SequenceGroup]] = [[] for _ in counts]
        self._sequences = 0

    def substitute(
        self, slots: list[int], num_sequences: int, lower_bounds: dict[int, int]
    ) -> None:
        """Fill up to ``num_sequences`` sequences of a configuration while every slot has a piece."""
        while num_sequences and (lengths := self._actual_lengths(slots, lower_bounds)):
            group_size = min(
                num_sequences, *(self._waiting[n] // lengths.count(n) for n in lengths)
            )
            group = self._open(group_size)
            for length in lengths:
                group, _ = self._place(group, length, 1)
            self._shelve([group])
            num_sequences -= group_size

    def best_fit(self, length: int) -> None:
        """Assign each unplaced piece of the given length to the fullest sequence it fits in."""
        while num_unplaced := self._waiting[length]:
            best_groups = next(filter(None, self._by_room[length:]), None)
            num_sequences = -(-num_unplaced // (self._capacity // length))
            group = best_groups.pop() if best_groups else self._open(num_sequences)
            updated, remainder = self._place(
                group, length, min(group.room // length, num_unplaced)
            )
            self._shelve([updated, *remainder])

    def _actual_lengths(
        self, slots: list[int], lower_bounds: dict[int, int]
    ) -> list[int]:
        """Return the longest unplaced length per slot, or ``[]`` if a size group is exhausted.

        Slots after the first may also use any capacity that other slots do not need, which
        recovers most of the space lost to rounding.
        """
        lengths: list[int] = []
        for index, slot in enumerate(slots):
            available = self._capacity - sum(lengths) - sum(slots[index + 1 :])
            candidates = range(available if index else slot, lower_bounds[slot], -1)
            if not (
                length := next(
                    (n for n in candidates if self._waiting[n] > lengths.count(n)), 0
                )
            ):
                return []
            lengths.append(length)
        return lengths

    def _open(self, num_sequences: int) -> _SequenceGroup:
        self._sequences += num_sequences
        return _SequenceGroup(
            self._sequences - num_sequences, num_sequences, self._capacity
        )

    def _shelve(self, sequence_groups: list[_SequenceGroup]) -> None:
        for group in sequence_groups:
            self._by_room[group.room].append(group)

    def _place(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> tuple[_SequenceGroup, list[_SequenceGroup]]:
        """Assign available pieces to a group; return the updated subgroup and any remainder."""
        first_sequence, num_sequences, available = group
        num_used = min(num_sequences, self._waiting[length] // per_sequence)
        rank = self._rank_ends[length] - self._waiting[length]
        self.placements.append(
            Placement(
                length,
                rank,
                num_used * per_sequence,
                per_sequence,
                first_sequence,
                self._capacity - available,
            )
        )
        self._waiting[length] -= num_used * per_sequence
        remainder = (
            [
                _SequenceGroup(
                    first_sequence + num_used, num_sequences - num_used, available
                )
            ]
            if num_used < num_sequences
            else []
        )
        return (
            _SequenceGroup(first_sequence, num_used, available - per_sequence * length),
            remainder,
        )

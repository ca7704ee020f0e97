"""Non-recursive suffix array construction by grouping suffixes with equal Lyndon prefixes.

The grouping follows Baier, "Linear-time Suffix Sorting" (2016). It processes the groups of a text
strictly sequentially, so each step here is vectorized across many short texts.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hourbook.llm.arrays import (
    get_sequence_ids,
    find_runs_from_mask,
    find_runs,
    expand_ranges,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``data``."""
    if not len(data):
        return np.empty(0, np.int64)
    # Prefix each text with a root: a sentinel below all bytes that also ends the previous text.
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    roots = offsets + np.arange(len(offsets))
    steps = list(_SuffixGrouping(symbols, roots).descend())
    slots = np.delete(_assign_suffix_slots(steps, len(symbols)), roots)
    order = np.empty(len(data), np.int64)
    order[slots - get_sequence_ids(offsets) - 1] = np.arange(len(data))
    return order


class _FinalizedGroup(NamedTuple):
    """The groups finalized in a single step, one per active text.

    ``members`` will fill the suffix array slots in ``[groups, tops)``. Each member consists of one
    or more repeats of its group's Lyndon word, followed by the smaller suffix at ``rests``.
    ``tiers`` is the group's first slot plus the member's number of additional repeats.
    """

    groups: np.ndarray
    tops: np.ndarray
    members: np.ndarray
    tiers: np.ndarray
    rests: np.ndarray


class _SuffixGrouping:
    """Ordered groups of suffixes that share a context: a prefix that grows to their Lyndon prefix.

    Each group covers a range of suffix array slots and is identified by its first slot. Suffixes
    that are not yet finalized form a linked list in text order, so the previous smaller suffix of
    a member of the highest group is simply its predecessor in the list.
    """

    def __init__(self, symbols: np.ndarray, roots: np.ndarray) -> None:
        size = len(symbols)
        text_bounds = pairwise(roots)
        order = np.concatenate(
            [symbols[a:b].argsort(kind="stable") + a for a, b in text_bounds]
        )
        self._roots = roots
        self._before = np.arange(-1, size, dtype=np.int32)
        self._after = np.arange(1, size + 2, dtype=np.int32)
        self._unfinished = np.ones(size, bool)
        self._lists = np.empty(2 * size, np.int32)
        self._listed = 0
        tables = np.empty((5, size + 1), np.int32)
        (
            self._group_of,
            self._end_of,
            self._ending_at,
            self._list_start,
            self._list_size,
        ) = tables
        first_symbols = symbols[order]
        self._open_groups(
            order,
            *find_runs_from_mask(
                (np.diff(first_symbols, prepend=0) != 0) | (first_symbols == 0)
            ),
        )

    def descend(self) -> Iterator[_FinalizedGroup]:
        """Finalize groups in descending order, appending each context to its parents' contexts."""
        lower_bounds = self._roots[:-1] + 1
        upper_bounds = self._roots[1:]
        while (is_active := upper_bounds > lower_bounds).any():
            lower_bounds = lower_bounds[is_active]
            upper_bounds = upper_bounds[is_active]
            groups = self._ending_at.take(upper_bounds)
            members = self._take_members(groups)
            previous = self._before.take(members)
            # Consecutive members share the same previous smaller suffix.
            run_starts, repeats = find_runs_from_mask(self._unfinished.take(previous))
            run_tails = run_starts + repeats - 1
            parents = previous.take(run_starts)
            successors = self._after.take(members.take(run_tails))
            self._after[parents], self._before[successors] = successors, parents
            tiers = (
                self._group_of.take(members)
                + run_tails.repeat(repeats)
                - np.arange(len(members))
            )
            yield _FinalizedGroup(
                groups, upper_bounds, members, tiers, successors.repeat(repeats)
            )
            self._regroup(parents, repeats)
            upper_bounds = groups

    def _take_members(self, groups: np.ndarray) -> np.ndarray:
        """Finalize and return the groups' members, skipping those finalized in a higher group."""
        positions = expand_ranges(
            self._list_start.take(groups), self._list_size.take(groups)
        )
        candidates = self._lists.take(positions)
        members = candidates[self._unfinished.take(candidates)]
        self._unfinished[members] = False
        return members

    def _regroup(self, parents: np.ndarray, repeats: np.ndarray) -> None:
        """Move parents to new groups at the end of their old ones, by ascending repeat count."""
        old_groups = self._group_of.take(parents)
        sort_keys = old_groups.astype(np.int64) << 32 | repeats
        order = sort_keys.argsort(kind="stable")
        run_starts, sizes = find_runs(sort_keys.take(order))
        old_groups = old_groups.take(order)
        sources = old_groups.take(run_starts)
        starts = self._end_of.take(sources) - (
            old_groups.searchsorted(sources, "right") - run_starts
        )
        first_splits, _ = find_runs(sources)
        first_splits = first_splits[(starts > sources).take(first_splits)]
        shrunk_groups = sources.take(first_splits)
        ends = starts.take(first_splits)
        self._end_of[shrunk_groups], self._ending_at[ends] = ends, shrunk_groups
        self._open_groups(parents.take(order), starts, sizes)

    def _open_groups(
        self, members: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        ends = starts + sizes
        self._group_of[members] = starts.repeat(sizes)
        self._end_of[starts], self._ending_at[ends] = ends, starts
        self._list_start[starts] = sizes.cumsum() - sizes + self._listed
        self._list_size[starts] = sizes
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)


def _assign_suffix_slots(steps: list[_FinalizedGroup], size: int) -> np.ndarray:
    """Return the suffix array slot of each suffix.

    Groups are processed in ascending order, so the suffixes at ``rests`` already have their slots.
    """
    slots = np.zeros(size + 1, np.int32)
    for groups, upper_bounds, members, tiers, successors in reversed(steps):
        order = (tiers << 32 | slots.take(successors)).argsort(kind="stable")
        slots[members.take(order)] = expand_ranges(groups, upper_bounds - groups)
    return slots

"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xD6E8FEB86659FD93
_BLOCK_BITS = 16
_BLOCK_SIZE = 1 << _BLOCK_BITS


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence id of every element."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def get_sequence_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the sequence ids of the elements at the given positions."""
    return offsets.searchsorted(positions, "right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of start positions whose ``width``-element window fits within one sequence."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - width + 1, 0)
    return np.tile([True, False], len(lengths)).repeat(
        np.c_[window_counts, lengths - window_counts].ravel()
    )


def find_runs_from_mask(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs, given a mask of run starts."""
    starts = is_run_start.nonzero()[0]
    return (
        starts,
        np.concatenate((starts[1:], [len(is_run_start)]))[: len(starts)] - starts,
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return find_runs_from_mask(is_run_start)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into balanced slices, each weighing at most ``limit`` plus its last item."""
    prefix_sums = lengths_to_offsets(weights)
    num_slices = max(1, -(-int(prefix_sums[-1]) // limit))
    starts, _ = find_runs(prefix_sums[:-1] // (prefix_sums[-1] // num_slices + 1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that every bit depends on all others."""
    values = (values ^ (values >> 32)) * np.uint64(_MIX_MULTIPLIER)
    return values ^ (values >> 29)


class SliceHashes:
    """Polynomial rolling hashes of arbitrary slices of an array, each computed in constant time.

    Each power of the base is split into a per-block factor and a within-block factor, so the tables
    cached on a worker do not grow with the longest array it has processed.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverses = _get_block_power_tables()
        num_blocks = len(symbols) // _BLOCK_SIZE + 1
        self._block_inverses = _compute_base_powers(-_BLOCK_SIZE, num_blocks)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        self._sums[1:] = symbols
        _scale_in_place(
            self._sums[1:], powers, _compute_base_powers(_BLOCK_SIZE, num_blocks)
        )
        np.cumsum(self._sums, out=self._sums)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hashes of the given slices."""
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._inverses[starts & _BLOCK_SIZE - 1]
        hashes *= self._block_inverses[starts >> _BLOCK_BITS]
        return mix64(hashes)

    def sliding(self, width: int) -> np.ndarray:
        """Hash every sliding window of the given width. Only the high bits are well mixed."""
        hashes = self._sums[width:] - self._sums[:-width]
        _scale_in_place(hashes, self._inverses, self._block_inverses)
        return hashes


def _scale_in_place(
    values: np.ndarray, position_factors: np.ndarray, block_factors: np.ndarray
) -> None:
    """Multiply each value in place by the factors for its block and its position in that block."""
    for start, factor in zip(range(0, len(values), _BLOCK_SIZE), block_factors):
        block = values[start : start + _BLOCK_SIZE]
        block *= position_factors[: len(block)]
        block *= factor


def _compute_base_powers(step: int, count: int) -> np.ndarray:
    """Return ``_HASH_BASE ** (i * step)`` modulo ``2**64`` for each ``i`` in ``range(count)``."""
    factors = np.full(count, pow(_HASH_BASE, step, 1 << 64), np.uint64)
    factors[0] = 1
    return factors.cumprod()


@cache
def _get_block_power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the base powers for one block, and their modular inverses times the mix multiplier."""
    return _compute_base_powers(1, _BLOCK_SIZE + 1)[1:], _compute_base_powers(
        -1, _BLOCK_SIZE + 1
    )[1:] * np.uint64(_MIX_MULTIPLIER)

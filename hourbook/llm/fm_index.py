"""An FM-index over integer symbols, with matching statistics computed by backward search.

The index follows Ferragina and Manzini (2000). When a match cannot be extended it falls back
to its parent interval, as in Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010). The search is vectorised across texts.
"""

import numpy as np

from hourbook.llm.arrays import lengths_to_offsets


class WaveletTree:
    """A pointerless wavelet tree that stores a sequence as one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            )
            words = packed.view("<u8")
            cumulative_ones = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append(
                (words, cumulative_ones[1:], len(is_set) - cumulative_ones[-1])
            )
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus equal symbols before each position."""
        for bit, (words, cumulative_ones, num_zeros) in enumerate(self._levels):
            word_indices = positions >> 6
            remaining_bits = words.take(word_indices) >> (positions & 63).view(
                np.uint64
            )
            ones_before = cumulative_ones.take(word_indices) - np.bitwise_count(
                remaining_bits
            )
            positions = positions - ones_before
            positions += (symbols >> bit & 1) * (num_zeros + ones_before - positions)
        return positions * (symbols >> len(self._levels) == 0)


class FmIndex:
    """An index of texts, stored as a wavelet tree of their Burrows-Wheeler transform.

    Symbols are non-negative integers. Neither the texts nor their suffix array are retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        num_texts = len(offsets) - 1
        # End each text with a unique sentinel for sorting, so matches cannot cross text boundaries.
        terminated = np.insert(
            symbols.astype(np.int64) + num_texts, offsets[1:], np.arange(num_texts)
        )
        suffix_array, lcp = _build_suffix_and_lcp_arrays(terminated)
        self._size = len(terminated)
        self._transform = WaveletTree(
            np.maximum(terminated[suffix_array - 1] - num_texts + 1, 0).astype(np.int32)
        )
        self._common = np.concatenate(([-1], lcp, [-1]), dtype=np.int32)
        self._wider_from = _find_previous_smaller(self._common)
        self._wider_to = (
            self._size - _find_previous_smaller(self._common[::-1].copy())[::-1]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query texts.

        ``min_occurrences`` specifies, per text, how many times a match must occur in the index.
        """
        lengths = np.zeros(len(symbols), np.int64)
        zeros = np.zeros(len(min_occurrences), np.int64)
        state = np.stack(
            (
                zeros,
                zeros + self._size,
                zeros,
                offsets[1:],
                offsets[:-1],
                min_occurrences,
            )
        )
        while (state := state.compress(state[3] > state[4], axis=1)).size:
            interval, (match_length, position, _, min_count) = state[:2], state[2:]
            next_interval = self._transform.sorted_rank(
                symbols[position - 1] + 1, interval
            )
            can_extend = next_interval[1] - next_interval[0] >= min_count
            fallback_indices = (~can_extend & (match_length > 0)).nonzero()[0]
            np.copyto(interval, next_interval, where=can_extend)
            match_length += can_extend
            lengths[position - 1] = match_length
            position -= 1
            position[fallback_indices] += 1
            state[:3, fallback_indices] = self._parent(*interval[:, fallback_indices])
        return lengths

    def _parent(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the bounds and longest common prefix length of each interval's parent."""
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return (
            self._wider_from[boundary],
            self._wider_to[boundary],
            self._common[boundary],
        )


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling."""
    size = len(symbols)
    suffix_array = symbols.argsort()
    levels = []
    keys = symbols[suffix_array]
    while not (differs := keys[1:] != keys[:-1]).all():
        sorted_ranks = lengths_to_offsets(differs) + 1
        ranks = np.zeros(size + 1, np.int32)
        ranks[suffix_array] = sorted_ranks
        keys = sorted_ranks << 32 | ranks.take(
            suffix_array + (1 << len(levels)), mode="clip"
        )
        levels.append(ranks)
        sort_order = keys.argsort(kind="stable")
        suffix_array = suffix_array[sort_order]
        keys = keys[sort_order]
    lcp = np.zeros(max(size - 1, 0), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (
            ranks.take(suffix_array[:-1] + lcp) == ranks.take(suffix_array[1:] + lcp)
        ) << level
    return suffix_array, lcp


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior element.

    The first and last elements are sentinels and must be smaller than all others.
    """
    nearest = np.arange(-1, len(values) - 1)
    unresolved = np.arange(1, len(values) - 1)
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest.astype(np.int32)

"""A compressed FM-index over passages of words (Ferragina and Manzini, FOCS 2000).

The Burrows-Wheeler transform is stored only as a frequency-balanced wavelet tree, so the number of bits per word
is close to the entropy. All operations are vectorized and process many queries at once.
"""

import numpy as np

from viewtally.llm.arrays import lengths_to_offsets, find_run_boundaries

SEPARATOR = 0

_LEAF = -1
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._words))
        self.size = len(bits)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A wavelet tree over a sequence with at least two distinct symbols, numbered from 0.

    Each node splits its symbols into two ranges of roughly equal total frequency. All nodes are stored in one bit
    vector in level order. The edge to a child has index ``2 * node + side``.
    """

    def __init__(self, symbols: np.ndarray):
        symbol_offsets = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(symbol_offsets) - 1])
        bits = []
        splits = []
        starts = []
        children = []
        child_offsets = []
        n_nodes = n_bits = 0
        while len(low):
            sizes = symbol_offsets[high] - symbol_offsets[low]
            split = np.clip(
                np.searchsorted(symbol_offsets, symbol_offsets[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            goes_right = symbols >= np.repeat(split, sizes)
            bits.append(goes_right)
            splits.append(split)
            starts.append(n_bits + lengths_to_offsets(sizes)[:-1])
            n_nodes = n_nodes + len(low)
            n_bits = n_bits + len(symbols)

            # The next level stores all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            sizes = symbol_offsets[high] - symbol_offsets[low]
            is_internal = high - low > 1
            children.append(
                np.where(
                    is_internal, n_nodes + lengths_to_offsets(is_internal)[:-1], _LEAF
                ).reshape(2, -1)
            )
            child_offsets.append(
                np.where(
                    is_internal,
                    n_bits + lengths_to_offsets(sizes * is_internal)[:-1],
                    symbol_offsets[low],
                ).reshape(2, -1)
            )
            symbols = np.concatenate([symbols[~goes_right], symbols[goes_right]])[
                np.repeat(is_internal, sizes)
            ]
            low, high = low[is_internal], high[is_internal]

        self.bits = BitVector(np.concatenate(bits))
        self._splits = np.concatenate(splits)
        starts = np.concatenate(starts)
        ones = self.bits.ones_before(starts)
        self._children = np.hstack(children).T.ravel()
        self._shifts = (np.hstack(child_offsets) - [starts - ones, ones]).T.ravel()

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus that of equal symbols before the position."""
        lf_positions = np.empty_like(positions)
        active = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(active):
            goes_right = symbols >= self._splits[nodes]
            ones = self.bits.ones_before(positions)
            edges = 2 * nodes + goes_right
            lf_positions[active] = positions = (
                np.where(goes_right, ones, positions - ones) + self._shifts[edges]
            )
            nodes = self._children[edges]
            internal = np.flatnonzero(nodes != _LEAF)
            if len(internal) < len(nodes):
                active = active[internal]
                nodes = nodes[internal]
                symbols = symbols[internal]
                positions = positions[internal]
        return lf_positions


class FMIndex:
    """An FM-index over a ``text`` in which every passage ends with ``SEPARATOR``.

    ``is_duplicated`` marks the positions of passages that represent multiple occurrences.
    """

    def __init__(self, text: np.ndarray, is_duplicated: np.ndarray):
        suffix_array = _build_suffix_array(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._copied = BitVector(is_duplicated[suffix_array])

    def matching_statistics(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the length of the longest substring ending at each of ``ends`` that is indexed at least twice."""
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        suffix_ranges = np.repeat([[0], [self._copied.size]], len(ends), axis=1)
        while len(active):
            symbols = text[ends[active] - lengths[active] - 1]
            low, high = suffix_ranges = self.transform.sorted_places(
                np.tile(symbols, 2), suffix_ranges.ravel()
            ).reshape(2, -1)
            occurrences = (
                high
                - low
                + self._copied.ones_before(high)
                - self._copied.ones_before(low)
            )
            can_extend = (occurrences > 1) & (symbols != SEPARATOR)
            active = active[can_extend]
            suffix_ranges = suffix_ranges[:, can_extend]
            lengths[active] += 1
        return lengths

    def repeated_intervals(
        self, text: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and ends of intervals that exactly cover the repeated substrings of at least ``min_length``.

        One matching statistic resolves many end positions. If the match ending at ``end`` begins at ``start``, all
        windows inside it are repeated, and those spanning from before ``start`` to ``end`` or beyond are not. Each
        passage is therefore searched from its last word, and the unresolved ranges of end positions are then
        bisected until none remain.
        """
        last = np.flatnonzero(text == SEPARATOR)
        first = np.append(0, last[:-1] + 1) + min_length
        ends = last
        intervals = [np.empty((2, 0), np.int64)]
        while (is_unresolved := first <= last).any():
            first = first[is_unresolved]
            last = last[is_unresolved]
            ends = ends[is_unresolved]
            starts = ends - self.matching_statistics(text, ends)
            earliest_end = starts + min_length
            intervals.append(np.stack([starts, ends])[:, earliest_end <= ends])
            first = np.concatenate([first, np.maximum(ends + 1, earliest_end)])
            last = np.concatenate([np.minimum(ends, earliest_end) - 1, last])
            ends = (first + last + 1) // 2
        starts, ends = np.hstack(intervals)
        return starts, ends


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Each separator is treated as a distinct symbol, so the longest passage bounds the number of rounds.
    """
    is_separator = text == SEPARATOR
    keys = np.where(
        is_separator,
        np.cumsum(is_separator),
        text.astype(np.int64) + is_separator.sum(),
    )
    prefix_length = 1
    ranks = np.empty(len(text), np.int64)
    while True:
        order = np.argsort(keys)
        bounds = find_run_boundaries(keys[order])
        if len(bounds) > len(text):
            return order
        ranks[order] = np.repeat(bounds[:-1], np.diff(bounds))
        keys = ranks * len(text) + np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length

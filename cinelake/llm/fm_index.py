"""FM-index over one shard of passages, with matching statistics computed by backward search.

Implements the search from Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal
exact matches on compressed full-text indexes" (2010), vectorized across all query passages.
"""

from __future__ import annotations

import numpy as np

from cinelake.llm.batches import lengths_to_offsets, run_start_mask
from cinelake.llm.wavelet_tree import WaveletTree


class FMIndex:
    """Index of the passages `symbols[offsets[i]:offsets[i+1]]`, with dense symbol IDs from 0.

    Stores only the Burrows-Wheeler transform (BWT) in a wavelet tree and the longest common prefix
    (LCP) array, not the passages or their suffix array. Matches never cross passage boundaries.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        num_passages = len(offsets) - 1
        # End each passage with a unique sentinel for sorting. All sentinels map to 0 in the BWT.
        text = np.insert(
            symbols.astype(np.int32) + num_passages,
            offsets[1:],
            np.arange(num_passages),
        )
        suffix_array, lcp = _build_suffix_array(text)
        bwt = np.maximum(text[suffix_array - 1] - (num_passages - 1), 0)
        self.size = len(text)
        self.first_row = lengths_to_offsets(np.bincount(bwt))
        self.transform = WaveletTree(bwt)
        self.shared = MinSegmentTree(np.concatenate([[-1], lcp, [-1]]))

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query passages.

        A match for passage `i` must occur in the index at least `min_occurrences[i]` times.
        Passages are scanned right to left. A match that cannot be extended by the next symbol is
        shortened and retried.
        """
        statistics = np.zeros(len(symbols), np.int32)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        intervals = np.repeat([[0], [self.size]], len(starts), axis=1)
        lengths = np.zeros(len(starts), np.int32)
        while (active := np.flatnonzero(positions >= starts)).size:
            positions = positions[active]
            starts = starts[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            min_occurrences = min_occurrences[active]

            next_symbols = symbols[positions] + 1
            extended = self.first_row[next_symbols] + self.transform.rank(
                next_symbols, intervals
            )
            is_match = extended[1] - extended[0] >= min_occurrences
            needs_retry = ~is_match & (lengths > 0)
            intervals = np.where(is_match, extended, intervals)
            lengths = lengths + is_match
            intervals[:, needs_retry], lengths[needs_retry] = self._shorten(
                intervals[:, needs_retry]
            )
            statistics[positions] = lengths
            positions -= ~needs_retry
        return statistics

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix with more occurrences."""
        lengths = self.shared.values(intervals).max(axis=0)
        parents = np.repeat([[0], [self.size]], len(lengths), axis=1)
        nonempty = np.flatnonzero(lengths)
        parents[0, nonempty] = self.shared.nearest_below(
            intervals[0, nonempty], lengths[nonempty], step=-1
        )
        parents[1, nonempty] = self.shared.nearest_below(
            intervals[1, nonempty], lengths[nonempty], step=1
        )
        return parents, lengths


class MinSegmentTree:
    """Range-minimum segment tree over small integers."""

    def __init__(self, values: np.ndarray):
        self.leaves = width = 1 << (len(values) - 1).bit_length()
        self.nodes = np.full(
            2 * width, -1, np.min_scalar_type(-1 - max(values.max(), 0))
        )
        self.nodes[width : width + len(values)] = values
        while width := width // 2:
            children = self.nodes[2 * width : 4 * width]
            self.nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def values(self, positions: np.ndarray) -> np.ndarray:
        return self.nodes[positions + self.leaves]

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the nearest position with a value below each limit, going left (-1) or right (1)."""
        node = positions + self.leaves
        near_side = int(step < 0)
        ascending = np.flatnonzero(self.nodes[node] >= limits)
        while ascending.size:
            neighbour = node[ascending] + step
            node[ascending] = neighbour >> (neighbour & 1 == near_side)
            ascending = ascending[self.nodes[node[ascending]] >= limits[ascending]]
        descending = np.flatnonzero(node < self.leaves)
        while descending.size:
            near_child = 2 * node[descending] + near_side
            node[descending] = near_child ^ (
                self.nodes[near_child] >= limits[descending]
            )
            descending = descending[node[descending] < self.leaves]
        return node - self.leaves


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with the LCP array.

    The last symbol must be unique. `ranks[k]` ranks the suffixes by their first `2**k` symbols.
    """
    ranks = [text]
    while True:
        prefix_length = 1 << (len(ranks) - 1)
        sort_keys = ranks[-1].astype(np.int64) << 32
        sort_keys[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(sort_keys)
        is_new_key = run_start_mask(sort_keys.take(suffix_array))
        if is_new_key.all():
            break
        ranks.append(np.empty_like(text))
        ranks[-1][suffix_array] = np.cumsum(is_new_key)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) << level
    return suffix_array, lcp

"""Compressed wavelet tree for rank queries: counting a symbol's occurrences before a position."""

from __future__ import annotations

import numpy as np

LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Bit vector packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masked_words = self.words.take(word_indices) & LOW_BIT_MASKS.take(
            positions & 63
        )
        return self.ones_before.take(word_indices) + np.bitwise_count(masked_words)


class WaveletTree:
    """A wavelet tree over the symbols 0, 1, 2, ..., each of which must occur at least once.

    The tree is shaped by a Shannon code, so frequent symbols have short paths and the average bits
    per symbol is less than the sequence's entropy plus one. The nodes of each level are
    concatenated into one bit vector. Leaves have the highest indices in their level, so symbols
    that end there can be truncated from its right end.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self.depth = np.ceil(np.log2(len(sequence) / counts)).astype(np.int8)
        self.height = int(self.depth.max())
        codes = _canonical_codes(self.depth)
        self.path = codes << (self.height - self.depth)
        self.leaf_start = np.zeros(len(counts), np.int32)
        self.levels: list[tuple[BitVector, np.ndarray]] = []

        paths = self.path[sequence]
        for depth in range(1, self.height + 1):
            child = paths >> (self.height - depth)
            is_right = (child & 1).astype(bool)
            sizes = np.bincount(child, minlength=(child[-1] | 1) + 1).reshape(-1, 2)
            starts = np.cumsum(sizes) - sizes.ravel()
            # A bit's rank across the level plus its child's offset is its position in the next level.
            offsets = (starts - (np.cumsum(sizes, axis=0) - sizes).ravel()).astype(
                np.int32
            )
            self.levels.append((BitVector(is_right), offsets))
            self.leaf_start[self.depth == depth] = starts[codes[self.depth == depth]]

            next_paths = np.empty_like(paths)
            for indices in np.flatnonzero(~is_right), np.flatnonzero(is_right):
                next_paths[
                    offsets.take(child.take(indices)) + np.arange(len(indices))
                ] = paths.take(indices)
            paths = next_paths[: counts[self.depth > depth].sum()]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before `positions[:, i]`, vectorized over `i`."""
        depths = self.depth.take(symbols)
        depth_order = np.argsort(depths, kind="stable")
        paths = self.path.take(symbols.take(depth_order))
        level_positions = positions.take(depth_order, axis=1)
        finished_counts = np.cumsum(np.bincount(depths))[:-1]
        for depth, (n_finished, (bits, offsets)) in enumerate(
            zip(finished_counts, self.levels), start=1
        ):
            child = paths[n_finished:] >> (self.height - depth)
            active_positions = level_positions[:, n_finished:]
            ones = bits.rank(active_positions)
            active_positions[:] = offsets.take(child) + np.where(
                child & 1, ones, active_positions - ones
            )
        ranks = np.empty_like(level_positions)
        ranks[:, depth_order] = level_positions
        return ranks - self.leaf_start.take(symbols)


def _canonical_codes(depths: np.ndarray) -> np.ndarray:
    """Return each symbol's node index within its level, numbering internal nodes before leaves."""
    codes = np.zeros(len(depths), np.int32)
    n_internal = 0
    for depth in range(depths.max(), 0, -1):
        leaves = np.flatnonzero(depths == depth)
        codes[leaves] = n_internal + np.arange(len(leaves))
        n_internal = (n_internal + len(leaves) + 1) // 2
    return codes

"""Hierarchical index for Hamming-distance search over 64-bit fingerprints.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (2015). Neighbours in Gray code order differ in few bits, so a range of fingerprints
shares most of its leading bits. Each node stores the bits common to its range but not its parent's.
A search accumulates the distance top-down and prunes a subtree once it exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Maximum number of (query, node) pairs evaluated per batch.
PAIR_BATCH_SIZE = 1 << 16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return each unsigned fingerprint's position in the reflected binary Gray code."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Binary tree over sorted fingerprints.

    Node `n` at level `k` covers `2**k` fingerprints starting at position `n << k`.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns = fingerprints
        masks = ~np.zeros_like(fingerprints)
        while len(patterns) > 1:
            left = np.arange(0, len(patterns), 2)
            right = np.minimum(left + 1, len(patterns) - 1)
            parent_masks = (
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            )
            residual_masks = masks & ~np.repeat(parent_masks, 2)[: len(masks)]
            self.levels.append((patterns & residual_masks, residual_masks))
            patterns, masks = patterns[left], parent_masks
        self.levels.append((patterns & masks, masks))

    def close_pairs(self, ends: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
        """Yield batches of pairs `i < j < ends[i]` whose fingerprints are within `max_distance`."""
        queries = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
        roots = np.zeros_like(queries)
        stack = [(len(self.levels) - 1, np.stack([queries, roots, roots]))]
        while stack:
            level, candidates = stack.pop()
            if candidates.shape[1] > PAIR_BATCH_SIZE:
                stack += [
                    (level, half) for half in np.array_split(candidates, 2, axis=1)
                ]
                continue
            query, node, _ = candidates
            in_range = (node << level < ends[query]) & (node + 1 << level > query + 1)
            query, node, distance = candidates.compress(in_range, axis=1)
            patterns, masks = self.levels[level]
            distance += np.bitwise_count(
                self.fingerprints[query] & masks[node] ^ patterns[node]
            )
            matches = np.stack([query, node, distance]).compress(
                distance <= max_distance, axis=1
            )
            if matches.size and level:
                children = np.repeat(matches, 2, axis=1)
                children[1] = 2 * children[1] + np.arange(children.shape[1]) % 2
                stack.append((level - 1, children))
            elif matches.size:
                yield matches[:2]

    def roots(self, ends: np.ndarray, max_distance: int) -> np.ndarray:
        """Return the smallest position in each position's connected component.

        Streams `close_pairs` through union-find without retaining the pairs.
        """
        parent = np.arange(len(ends))
        for pairs in self.close_pairs(ends, max_distance):
            while pairs.size:
                root_pairs = _find_roots(parent, pairs)
                pairs = root_pairs[:, root_pairs[0] != root_pairs[1]]
                np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        return _find_roots(parent, np.arange(len(ends)))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each node's union-find root, applying path halving to `parent` in place."""
    while not np.array_equal(grandparents := parent[parent[nodes]], nodes):
        parent[nodes] = grandparents
        nodes = grandparents
    return nodes

"""The byte-pair encoding (BPE) merge loop, vectorized over many short words."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from cinelake.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    interleave,
)

ID_TYPE = np.dtype("<u4")

# Sentinel that is never a valid token id or merge rank. Also used as the word separator.
NONE = 2**31 - 1


class MergeTable:
    """A tokenizer's BPE merge rules. Each word is a binary value of packed symbol ids."""

    def __init__(self, ids: Mapping[str, int], merges: Iterable[Sequence[str]]):
        # Duplicate pairs take the rank of their last occurrence.
        ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        sorted_pairs = sorted(ranks, key=ranks.get)
        self.pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in sorted_pairs], "int64"
        )
        self.products = np.array(
            [ids[left + right] for left, right in sorted_pairs], ID_TYPE
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Return each word's tokens by repeatedly merging its leftmost lowest-ranked pair."""
        data, offsets = flatten_bytes(words)
        offsets //= ID_TYPE.itemsize
        symbols = np.insert(data.view(ID_TYPE), offsets[1:], NONE)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        word_indices = np.arange(len(words))
        lengths = np.diff(offsets) + 1
        finished = [(word_indices[:0], words[:0])]
        while word_indices.size:
            sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
            min_keys = np.minimum.reduceat(sort_keys, lengths_to_offsets(lengths)[:-1])
            can_merge = min_keys >> 32 != NONE
            keep_mask = np.repeat(can_merge, lengths)
            tokens = symbols[~keep_mask & (symbols != NONE)]
            finished += [
                (
                    word_indices[~can_merge],
                    to_binary_array(
                        tokens, lengths_to_offsets(lengths[~can_merge] - 1)
                    ),
                )
            ]

            merge_pos = min_keys[can_merge] & NONE
            symbols[merge_pos] = self.products[ranks[merge_pos]]
            ranks[merge_pos - 1] = self._ranks(
                symbols[merge_pos - 1], symbols[merge_pos]
            )
            ranks[merge_pos] = self._ranks(symbols[merge_pos], symbols[merge_pos + 2])
            keep_mask[merge_pos + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_indices)
            ranks = ranks.take(keep_indices)
            word_indices = word_indices[can_merge]
            lengths = lengths[can_merge] - 1
        return interleave(*finished)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(np.int32)
            & NONE
        )

"""Executor-side graph routines that process a partition's edges in bounded chunks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_root_finder(chunk_size: int) -> Callable[[Batches], Batches]:
    """Build a function that maps edges to `(node, root)`, buffering about `chunk_size` edges."""

    def find_roots(batches: Batches) -> Batches:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= chunk_size:
                yield _find_roots(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield _find_roots(pa.Table.from_batches(buffer))

    return find_roots


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to its component's smallest node, using union-find with path compression."""
    endpoints = np.concatenate([edges["one"].to_numpy(), edges["other"].to_numpy()])
    nodes, indexes = np.unique(endpoints, return_inverse=True)
    pairs = indexes.reshape(2, -1)
    root = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch({"node": nodes, "root": nodes[root]})

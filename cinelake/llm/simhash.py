"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints within distance `d` match on at least one of any `d + 1` disjoint bit blocks. Each
distinct fingerprint is therefore assigned to one *bucket* per block, and tasks search whole buckets
using a Gray-order index. Oversized buckets are split the same way, on the bits that still vary
among their members. Tasks emit a spanning forest of the matches rather than all matching pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.batches import (
    with_arrow_columns,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
    split_words,
    sanitize_text,
    rebatch_by_key,
)
from cinelake.llm.gray_index import GrayIndex, gray_rank
from cinelake.llm.rows import ROW_KEY, join_on_row_key, row_key
from cinelake.operators.graph import connected_components
from cinelake.operators.joins import skew_join
from cinelake.sources.workspace import materialize, materialize_and_count

Batches = Iterator[pa.RecordBatch]

SHINGLE_SEED = 42

# Number of fingerprints a task indexes at once. May be exceeded by at most one bucket.
MAX_INDEX_SIZE = 500_000


def add_fingerprints(docs: DataFrame, *, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in over half of the shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. Duplicate
    shingles count each time. Shorter texts form one shingle; texts with no words get fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "fingerprint": _compute_fingerprints(texts, shingle_words).view(np.int64)
        }

    return with_arrow_columns(
        docs, fingerprint_batch, "fingerprint bigint", sanitize_text()
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 20_000,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components formed by linking fingerprints that differ in at most
    `max_distance` bits, so all texts with no words share a group. Null ids sort last, and
    `component_id` is null only if every id in the group is null. Other columns are dropped.
    `bucket_limit` bounds task memory and does not affect the result.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_limit)
    return grouped.select(
        f"{ROW_KEY}.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 20_000,
) -> DataFrame:
    """Keep exactly one unmodified row with the minimum id from each of the `near_duplicate_groups`.

    Only the keys of dropped or duplicated rows are joined back to the documents.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_limit)
    key_counts = grouped.groupBy(
        ROW_KEY, (F.col(ROW_KEY) == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys, num_retained_keys = materialize_and_count(
        key_counts.filter("NOT stays OR count > 1"), F.col("stays")
    )
    unique_docs = join_on_row_key(docs, duplicate_keys, "left_anti")
    if not num_retained_keys:
        return unique_docs
    return unique_docs.union(
        _drop_exact_duplicates(
            join_on_row_key(docs, duplicate_keys.filter("stays"), "left_semi")
        )
    )


def link_fingerprints(
    fingerprints: DataFrame, *, max_distance: int = 4, bucket_limit: int = 20_000
) -> DataFrame:
    """Return the connected `component` of each `fingerprint` that is close to a different one."""
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be between 0 and 31 bits")

    def search_buckets(batches: Batches) -> Batches:
        for members in rebatch_by_key(batches, "bucket", MAX_INDEX_SIZE):
            yield _spanning_forest(members, max_distance)

    members = _assign_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance, bucket_limit
    )
    sorted_members = members.repartition("bucket").sortWithinPartitions("bucket")
    edges = materialize(
        sorted_members.mapInArrow(search_buckets, "member bigint, group bigint")
    )
    return connected_components(edges).toDF("fingerprint", "component")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's key, `fingerprint` and `keeper` (the key of its group's canonical row)."""
    fingerprinted = add_fingerprints(
        docs.select(row_key(), "text"), shingle_words=shingle_words
    )
    rows = materialize(fingerprinted.drop("text"))
    components = link_fingerprints(
        rows, max_distance=max_distance, bucket_limit=bucket_limit
    )
    labeled = skew_join(rows, components, "fingerprint", "left")
    rows = materialize(
        labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    nulls_last = F.struct(F.col(f"{ROW_KEY}.doc_id").isNull(), ROW_KEY)
    canonical_keys = rows.groupBy("component").agg(
        F.min(nulls_last)[ROW_KEY].alias("keeper")
    )
    return skew_join(rows, canonical_keys, "component")


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. Each task drops its local duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    ranked = docs.select(F.struct("*").alias("row"), row_key()).withColumn(
        "copy_number", row_number
    )
    return ranked.filter(F.col("copy_number") == 1).select("row.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, text_offsets = split_words(texts)
    word_bytes, word_offsets = flatten_bytes(words)
    normalized = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes().lower()
    word_starts = word_offsets + np.arange(len(word_offsets))

    word_counts = np.diff(text_offsets)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    shingle_offsets = lengths_to_offsets(shingle_counts)
    text_idx = offsets_to_segment_ids(shingle_offsets)
    start_word = (
        np.arange(len(text_idx)) - shingle_offsets[text_idx] + text_offsets[text_idx]
    )
    end_word = np.minimum(start_word + shingle_words, text_offsets[text_idx + 1])
    ranges = zip(word_starts[start_word].tolist(), (word_starts[end_word] - 1).tolist())
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(normalized[a:b], SHINGLE_SEED) for a, b in ranges), np.uint64
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat(
            hashes >> bit & np.uint64(1), shingle_offsets[non_empty]
        )
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return (`bucket`, `fingerprint`) rows where any pair within `max_distance` shares a bucket."""
    # Any bucket larger than this has enough varying bits to assign at least one to each block.
    max_size = max(bucket_limit, 2**max_distance)
    pending = fingerprints.withColumns(
        {"bucket": F.lit(0).cast("bigint"), "varying": F.lit(-1).cast("bigint")}
    )
    completed = []
    while True:
        blocks = pending.mapInArrow(
            lambda batches: (
                _split_bits_into_blocks(batch, max_distance + 1) for batch in batches
            ),
            "fingerprint bigint, bucket bigint, block bigint",
        )
        bucket = F.xxhash64(
            "bucket", "block", F.col("fingerprint").bitwiseAND(F.col("block"))
        )
        members = materialize(blocks.select(bucket.alias("bucket"), "fingerprint"))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized, num_oversized = materialize_and_count(
            stats.filter(F.col("size") > max_size).drop("size")
        )
        if not num_oversized:
            return functools.reduce(DataFrame.unionByName, completed, members)
        completed.append(skew_join(members, oversized, "bucket", "left_anti"))
        pending = skew_join(members, oversized, "bucket")


def _split_bits_into_blocks(members: pa.RecordBatch, num_blocks: int) -> pa.RecordBatch:
    """Assign each row's `varying` bits round-robin to blocks and emit one row per `block` mask."""
    remaining_bits = members["varying"].to_numpy().copy()
    block_masks = np.zeros((num_blocks, len(members)), np.int64)
    for i in range(64):
        lowest_bit = remaining_bits & -remaining_bits
        block_masks[i % num_blocks] |= lowest_bit
        remaining_bits ^= lowest_bit
    tiled_cols = {
        name: np.tile(members[name], num_blocks) for name in ("fingerprint", "bucket")
    }
    return pa.record_batch({**tiled_cols, "block": block_masks.ravel()})


def _spanning_forest(members: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Map each fingerprint with a match in its bucket to the root fingerprint of its `group`."""
    buckets = members["bucket"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy()
    fingerprints = fingerprints[
        np.lexsort([gray_rank(fingerprints.view(np.uint64)), buckets])
    ]
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    roots = GrayIndex(fingerprints.view(np.uint64)).roots(bucket_ends, max_distance)
    has_match = np.bincount(roots)[roots] > 1
    return pa.record_batch(
        {"member": fingerprints[has_match], "group": fingerprints[roots[has_match]]}
    )

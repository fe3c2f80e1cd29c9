"""Pack tokenized documents into training sequences with little padding and few splits.

A document is split only if it exceeds the sequence length. The resulting chunks are randomly
assigned to groups, and each group is bin-packed independently using first-fit decreasing. A few
thousand chunks are enough for near-optimal packing, so tasks stay small. The random grouping also
shuffles the corpus.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.llm.batches import (
    lengths_to_offsets,
    columns_except,
    to_binary_array,
    offsets_to_segment_ids,
    iter_slices,
    sanitize_text,
)
from cinelake.llm.byte_pairs import ID_TYPE
from cinelake.llm.tables import resolve_tokenizer_path
from cinelake.llm.token_counts import DEFAULT_TOKENIZER, load_encoder
from cinelake.operators.joins import hot_key_hashes

SEQUENCE_TOKENS = 4096
PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer: str | os.PathLike = DEFAULT_TOKENIZER,
    *,
    end_id: int = 2,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 4000,
    seed: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Return the chunks from `tokenize_and_split` with `ids_crc32`, `sequence_id` and `offset`.

    Each task processes one group at a time, averaging at most `group_size` chunks. If `with_ids`
    is false, only the packing plan is returned and token ids are not shuffled.
    """
    # Every token is at least one byte, which bounds the chunk count without tokenizing.
    max_chunks = F.floor(F.octet_length(sanitize_text()) / capacity) + 1
    num_groups = math.ceil((docs.agg(F.sum(max_chunks)).first()[0] or 1) / group_size)
    chunks = tokenize_and_split(
        docs, tokenizer, end_id=end_id, capacity=capacity
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    chunks = chunks if with_ids else chunks.drop("ids")
    return pack_pieces(
        chunks, num_groups, capacity, seed, hot_ids=hot_key_hashes(docs, "doc_id")
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str | os.PathLike = DEFAULT_TOKENIZER,
    *,
    end_id: int = 2,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of at most `capacity` tokens.

    Each chunk has a `doc_id`, a `start` and `length` in tokens, the document's token count
    `doc_tokens`, and its `ids` as little-endian unsigned 32-bit integers. Null or empty text yields
    one chunk containing only `end_id`. Rows are not deduplicated, and other columns are dropped.
    """
    encoder = load_encoder(resolve_tokenizer_path(tokenizer))

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
        doc_idx = offsets_to_segment_ids(chunk_offsets)
        start = (np.arange(len(doc_idx)) - chunk_offsets[doc_idx]) * capacity
        length = np.minimum(doc_tokens[doc_idx] - start, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": to_binary_array(ids, lengths_to_offsets(length)).cast(
                    pa.binary()
                ),
            }
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_batch(batch[rows])
            for batch in batches
            for rows in iter_slices(batch["text"])
        )

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(
        split_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(
    chunks: DataFrame,
    num_groups: int,
    capacity: int = SEQUENCE_TOKENS,
    seed: int = 0,
    hot_ids: Sequence[int] = (),
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Only `doc_id`, `start` and `length` are read; other columns pass through. Chunks are grouped by
    a hash of id and start, so a given `seed` produces the same packing for any input partitioning.
    Skewed ids, whose `xxhash64` is listed in `hot_ids`, are also salted by length and partition id.
    """
    placement_schema = StructType.fromDDL(PLACEMENT_SCHEMA)
    chunks = chunks.select(columns_except(chunks, placement_schema.names))
    salt = F.when(
        F.xxhash64("doc_id").isin(*hot_ids), F.hash("length", F.spark_partition_id())
    )
    group_hash = F.xxhash64(F.lit(seed), "doc_id", "start", salt)

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        bins = TournamentTree(len(group), capacity)
        bin_ids, offsets = np.array(
            [bins.place(size) for size in group["length"].to_pylist()]
        ).T
        sequence_ids = group["sequence_id"].to_numpy() + num_groups * bin_ids
        packed = group.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    # The group key is also the id of the group's first sequence.
    grouped = chunks.withColumn(
        "sequence_id", F.pmod(group_hash, F.lit(num_groups))
    ).groupBy("sequence_id")
    return grouped.applyInArrow(
        pack_group, StructType([*chunks.schema, *placement_schema])
    )


def assemble_sequences(
    packed: DataFrame, *, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids` and its chunks' `doc_ids` and `lengths`.

    Sequences are padded to `capacity` unless their length is already a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


class TournamentTree:
    """Binary tree whose leaves are bins and whose nodes store their subtree's max free capacity."""

    def __init__(self, num_bins: int, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << (num_bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits and return the bin index and offset within it."""
        free_capacity, node = self.room, 1
        if size > free_capacity[node]:
            raise ValueError(
                f"A piece of {size} tokens fits no sequence of {self.capacity}"
            )
        while node < self.leaves:
            node = 2 * node + (free_capacity[2 * node] < size)
        placement = node - self.leaves, self.capacity - free_capacity[node]
        free_capacity[node] -= size
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return placement

"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *spaced seed* hashes the tokens at the 1 positions of a fixed mask and ignores the rest, so it can
still match where an n-gram of the same span would not. Document seeds are joined with benchmark
seeds, and the two texts are then compared around each hit.

Only built-in Spark functions are used, and document text is never shuffled.
"""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.batches import sanitize_text
from cinelake.llm.rows import ROW_KEY, join_on_row_key, row_key
from cinelake.sources.workspace import materialize, materialize_and_count

# A token is a sequence of letters and digits, or a single CJK character (written without spaces).
CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{CJK_RANGES}]]+|[{CJK_RANGES}]"

# Benchmark items are split into chunks small enough for the match bitmask to fit in one bigint.
CHUNK_TOKENS = 63

# Documents are split into tiles of this many tokens to limit row size. The value has many
# divisors, so text that keeps repeating a short phrase produces identical tiles.
TILE_TOKENS = 840


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapCriteria:
    """Criteria for an overlap: at least `matches` equal tokens in an aligned, contiguous `window`.

    Items with fewer than `matches` tokens must match exactly and in full. Those with fewer than
    `shortest_item` are too common to indicate contamination and are ignored. The masks must detect
    every such overlap regardless of where substitutions occur, or a ValueError is raised.
    """

    window: int = 16
    matches: int = 13
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1110111", "110100000111")

    def __post_init__(self):
        if (
            not min(map(len, self.masks))
            <= self.shortest_item
            <= self.matches
            <= self.window
            < 32
        ):
            raise ValueError(
                "Needed: shortest mask <= shortest_item <= matches <= window < 32"
            )
        seed_positions = [
            {start + offset for offset in _set_bit_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
            if mask[0] == mask[-1] == "1"
        ]
        for substitutions in itertools.combinations(
            range(self.window), self.window - self.matches
        ):
            if not any(
                positions.isdisjoint(substitutions) for positions in seed_positions
            ):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substitutions}"
                )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
    *,
    block_chunks: int = 20_000,
) -> DataFrame:
    """Return one row for each overlapping pair of `doc_id` and benchmark `item_id`.

    `matched_tokens` counts how many of the item's `item_tokens` were found between the document's
    token offsets `start` and `end`. Case, punctuation and whitespace are ignored. Null or empty text
    on either side never matches. Rows with the same id and text are deduplicated.

    The benchmark is broadcast in blocks of about `block_chunks` chunks, at most 6 KB per chunk.
    Blocks are processed sequentially, and the documents are scanned once per block.
    """
    return _compute_overlaps(docs_df, benchmark_df, criteria, block_chunks).drop(
        ROW_KEY
    )


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
    *,
    block_chunks: int = 20_000,
) -> DataFrame:
    """Add a `contaminated` flag, the overlapping item count `n_items` and total `matched_tokens`."""
    overlaps_by_doc = _compute_overlaps(
        docs_df, benchmark_df, criteria, block_chunks
    ).groupBy(ROW_KEY)
    contaminated_df = overlaps_by_doc.agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        F.sum("matched_tokens").alias("matched_tokens"),
    )
    defaults = {"contaminated": False, "n_items": 0, "matched_tokens": 0}
    flagged_df = join_on_row_key(docs_df, materialize(contaminated_df), "left")
    return flagged_df.withColumns(
        {name: F.coalesce(name, F.lit(defaults[name])) for name in defaults}
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
    *,
    block_chunks: int = 20_000,
) -> DataFrame:
    """Drop documents that overlap any benchmark item, leaving the other rows unchanged."""
    contaminated_df = (
        _compute_overlaps(docs_df, benchmark_df, criteria, block_chunks)
        .select(ROW_KEY)
        .distinct()
    )
    return join_on_row_key(docs_df, materialize(contaminated_df), "left_anti")


def _compute_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: OverlapCriteria,
    block_chunks: int,
) -> DataFrame:
    item_chunks_df = materialize(_chunk_benchmark(benchmark_df, criteria))
    chunks_df, chunk_count = materialize_and_count(
        item_chunks_df.select("chunk", "expected").distinct()
    )
    block_count = max(math.ceil(chunk_count / block_chunks), 1)
    block_id = F.pmod("chunk", F.lit(block_count))
    tiles_df = _tile_documents(docs_df)
    block_match_dfs = [
        materialize(
            _verify_alignments(
                _align_chunks(tiles_df, chunks_df.filter(block_id == i), criteria),
                criteria,
            )
        )
        for i in range(block_count)
    ]
    matched_df = functools.reduce(DataFrame.union, block_match_dfs).join(
        item_chunks_df.drop("expected"), "chunk"
    )
    return (
        matched_df.withColumn("token", F.explode("tokens"))
        .groupBy(ROW_KEY, "doc_id", "item_id", "item_tokens")
        .agg(
            F.count_distinct(F.col("chunk_start") + F.col("token")).alias(
                "matched_tokens"
            ),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def _verify_alignments(
    alignments_df: DataFrame, criteria: OverlapCriteria
) -> DataFrame:
    """Return, per document and chunk, the chunk positions (`tokens`) matched in qualifying windows."""

    def add_window_matches(acc: Column, start: Column) -> Column:
        window_mask = _shift_left(
            F.lit((1 << criteria.window) - 1).cast("bigint"), start
        )
        match_bits = F.col("equal").bitwiseAND(window_mask)
        return F.when(
            F.bit_count(match_bits) >= min_matches, acc.bitwiseOR(match_bits)
        ).otherwise(acc)

    # Only a short item's single chunk can have fewer tokens than `criteria.matches`.
    min_matches = F.least(F.lit(criteria.matches), F.col("length"))
    positions = F.sequence(F.lit(0), F.lit(CHUNK_TOKENS - 1))
    doc_position = F.col("diagonal") + F.col("token")
    return (
        alignments_df.filter(F.bit_count("equal") >= min_matches)
        .withColumn(
            "verified",
            F.aggregate(positions, F.lit(0).cast("bigint"), add_window_matches),
        )
        .withColumn(
            "token",
            F.explode(F.filter(positions, lambda pos: F.getbit("verified", pos) == 1)),
        )
        .groupBy(ROW_KEY, "doc_id", "chunk")
        .agg(
            F.collect_set("token").alias("tokens"),
            F.min(doc_position).alias("start"),
            (F.max(doc_position) + 1).alias("end"),
        )
    )


def _token_hashes() -> Column:
    tokens = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(TOKEN_PATTERN), 0)
    return F.transform(tokens, lambda token: F.hash(token))


def _chunk_benchmark(benchmark_df: DataFrame, criteria: OverlapCriteria) -> DataFrame:
    """Split benchmark items into overlapping token chunks so that every window fits within one.

    The `chunk` key is a hash of its tokens, so a chunk shared by many items is searched for once.
    """
    items_df = benchmark_df.select(
        "item_id", _token_hashes().alias("tokens")
    ).distinct()
    last_start = F.greatest(F.size("tokens") - criteria.window, F.lit(0))
    starts = F.sequence(F.lit(0), last_start, F.lit(CHUNK_TOKENS - criteria.window + 1))
    return (
        items_df.filter(F.size("tokens") >= criteria.shortest_item)
        .withColumn("chunk_start", F.explode(starts))
        .select(
            "item_id",
            F.size("tokens").alias("item_tokens"),
            "chunk_start",
            F.slice("tokens", F.col("chunk_start") + 1, CHUNK_TOKENS).alias("expected"),
        )
        .withColumn("chunk", F.xxhash64("expected"))
    )


def _tile_documents(docs_df: DataFrame) -> DataFrame:
    """Split documents into tiles of `TILE_TOKENS`, with `CHUNK_TOKENS` of context on each side.

    Tiles identical to both neighbours are dropped, since they cannot add any new matches.
    """
    padding = F.array_repeat(F.lit(0), CHUNK_TOKENS)
    tokens = F.concat(padding, _token_hashes(), padding)
    padded_df = docs_df.select(row_key(), "doc_id", tokens.alias("all"))
    starts = F.sequence(F.lit(0), F.size("all") - 2 * CHUNK_TOKENS, F.lit(TILE_TOKENS))
    prev_tile, tile, next_tile = (
        F.slice("all", F.col("tile_start") + shift + 1, TILE_TOKENS + 2 * CHUNK_TOKENS)
        for shift in (-TILE_TOKENS, 0, TILE_TOKENS)
    )
    tiles_df = padded_df.withColumn("tile_start", F.explode(starts))
    return (
        tiles_df.filter((tile != next_tile) | (tile != prev_tile))
        .withColumn("tile", tile)
        .drop("all")
    )


def _with_seeds(
    df: DataFrame, tokens_column: str, position_column: str, margin: int, masks: tuple
) -> DataFrame:
    """Explode to one row per mask and position between the margins, adding the `seed` hash.

    The seed is null where the mask does not fit.
    """
    position = F.col(position_column)
    end = F.size(tokens_column) - margin
    seeds = [
        F.when(
            position + len(mask) <= end,
            F.xxhash64(
                F.lit(mask_index),
                *(
                    F.get(tokens_column, position + offset)
                    for offset in _set_bit_positions(mask)
                ),
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    positions_df = df.withColumn(
        position_column, F.explode(F.sequence(F.lit(margin), end))
    )
    return positions_df.withColumn("seed", F.explode(F.array(*seeds)))


def _align_chunks(
    tiles_df: DataFrame, chunks_df: DataFrame, criteria: OverlapCriteria
) -> DataFrame:
    """Align chunks to documents on shared seeds, with a bitmask (`equal`) of the matching tokens.

    `diagonal` is the document position at which the aligned chunk starts.
    """
    chunk_seeds_df = _with_seeds(chunks_df, "expected", "in_chunk", 0, criteria.masks)
    hits_df = (
        _with_seeds(tiles_df, "tile", "in_tile", CHUNK_TOKENS, criteria.masks)
        .join(F.broadcast(chunk_seeds_df.select("seed", "chunk", "in_chunk")), "seed")
        .join(F.broadcast(chunks_df), "chunk")
    )
    offset = F.col("in_tile") - F.col("in_chunk")
    aligned_tokens = F.slice("tile", offset + 1, F.size("expected"))
    match_bits = F.zip_with(
        aligned_tokens,
        "expected",
        lambda actual, expected: (actual == expected).cast("bigint"),
    )
    match_mask = F.aggregate(
        F.reverse(match_bits), F.lit(0).cast("bigint"), lambda acc, bit: 2 * acc + bit
    )
    diagonal = (F.col("tile_start") + offset - CHUNK_TOKENS).alias("diagonal")
    group_keys = [
        ROW_KEY,
        "doc_id",
        "chunk",
        F.size("expected").alias("length"),
        diagonal,
    ]
    return hits_df.groupBy(*group_keys).agg(F.max(match_mask).alias("equal"))


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value, num_bits)

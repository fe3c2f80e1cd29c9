"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

Querying every shard's index with every document would be quadratic, so the corpus is sharded such
that identical windows are always colocated:

1. A window's *anchor* (minimizer) is the minimum hash of its word n-grams, so identical windows
   have the same anchor. Consecutive windows with the same anchor form a *passage*.
2. A passage whose anchor is unique in the corpus contains no duplicates. The remaining passages are
   sharded by anchor, and identical passages are shuffled only once.
3. An FM-index is built for each shard and queried with that shard's passages. Intervals whose
   matching statistic is at least the window length are reported as duplicates.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.batches import (
    WORD_PATTERN,
    with_arrow_columns,
    offsets_to_segment_ids,
    run_start_mask,
    iter_slices,
    split_words,
    sanitize_text,
    rebatch_by_key,
    extract_words,
)
from cinelake.llm.fm_index import FMIndex
from cinelake.llm.rows import ROW_KEY, row_key
from cinelake.operators.joins import (
    SAMPLE_FRACTION,
    hot_key_hashes_from_sample,
    skew_join,
)
from cinelake.sources.workspace import (
    materialize,
    materialize_and_count,
    short_lived_shuffles,
)

Batches = Iterator[pa.RecordBatch]

# The fields of a document's row key, and the two hashes that identify a passage's content.
DOCUMENT_KEY = ["doc_id", "text_hash"]
PASSAGE_KEY = ["anchor", "digest"]
PASSAGE_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, length int, anchor bigint, digest bigint, "
    "recurs boolean"
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_AND_SPACE_PATTERN = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    window: int = 35,
    shard_words: int = 500_000,
    crowd: int = 20_000,
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text` and `removed` word ranges.

    A word is removed if it is part of a `window`-word sequence that also starts elsewhere in the
    input, including the same document. All occurrences are removed, so duplicate rows lose every
    window. Words are compared without normalization and removed along with trailing whitespace.
    Ranges are zero-based word offsets with an exclusive `end`. Nothing is removed from null or
    short texts, and null becomes empty. Ids may be null or duplicated. Other columns are dropped.

    Each index holds about `shard_words` words. Anchors with more than `crowd` distinct passages are
    split into individual windows and distributed across shards. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    # Every join reads exactly these two columns so that Spark can reuse the shuffle exchange.
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    with short_lived_shuffles(docs.sparkSession):
        passages = _split_hot_anchors(
            _find_candidate_passages(texts, window), texts, window, crowd
        )

    def search_shards(batches: Batches) -> Batches:
        for shard in rebatch_by_key(batches, "anchor", shard_words, weight="length"):
            yield _find_repeated_intervals(shard, window)

    first_occurrence = F.min(F.struct(*DOCUMENT_KEY, "start", "length")).alias("place")
    grouped = passages.groupBy(PASSAGE_KEY).agg(
        first_occurrence, (F.count("*") > 1).alias("has_copy")
    )
    distinct_passages = grouped.select(*PASSAGE_KEY, "has_copy", "place.*")
    intervals = (
        _with_words(distinct_passages, texts)
        .select(
            *PASSAGE_KEY, "has_copy", "length", F.array_join("words", " ").alias("text")
        )
        .repartition("anchor")
        .dropDuplicates(PASSAGE_KEY)
        .sortWithinPartitions(PASSAGE_KEY)
        .mapInArrow(
            search_shards, "anchor bigint, digest bigint, offset int, matched int"
        )
    )

    start = F.col("start") + F.col("offset")
    span = F.struct(start.alias("start"), (start + F.col("matched")).alias("end"))
    repeats = _collect_by_document(
        skew_join(passages, intervals, PASSAGE_KEY), span, "repeats"
    )
    joined = texts.join(repeats, ROW_KEY, "left")
    text_to_clean = F.when(F.col("repeats").isNotNull(), F.col("text"))
    schema = "rest string, removed array<struct<start: int, end: int>>"
    deduped = with_arrow_columns(
        joined, _remove_word_ranges, schema, text_to_clean, F.sort_array("repeats")
    )
    return deduped.select(
        f"{ROW_KEY}.doc_id", F.coalesce("rest", "text").alias("text"), "removed"
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the positions of passages whose anchor occurs more than once, without shuffling text.

    Hot anchors detected by sampling need no counting, so they are salted to avoid skew.
    """

    def split_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                yield from _split_passages(batch[rows], window)

    flattened = texts.select(f"{ROW_KEY}.*", "text")
    sample = flattened.sample(SAMPLE_FRACTION, seed=0).mapInArrow(
        split_partition, PASSAGE_SCHEMA
    )
    is_hot = F.xxhash64("anchor").isin(hot_key_hashes_from_sample(sample, "anchor"))
    window_spec = Window.partitionBy(
        "anchor", F.when(is_hot, F.hash(*DOCUMENT_KEY, "start"))
    )
    is_candidate = is_hot | F.col("recurs") | (F.count("*").over(window_spec) > 1)
    flagged = flattened.mapInArrow(split_partition, PASSAGE_SCHEMA).withColumn(
        "suspect", is_candidate
    )
    return materialize(flagged.filter("suspect").drop("suspect", "recurs"))


def _split_passages(docs: pa.RecordBatch, window: int) -> Batches:
    """Split documents into passages, each with an anchor and a content digest."""
    words, offsets = split_words(docs["text"])
    doc_idx = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(np.arange(len(words)) + window <= offsets[1:][doc_idx])
    if not starts.size:
        return
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64).take(
        encoded.indices
    )

    # N-grams a third of the window long rarely match by chance and still give fairly long passages.
    ngram_size = -(-window // 3)
    ngrams_per_window = window - ngram_size + 1
    ngram_hashes = _rolling_reduce(
        hashes, ngram_size, lambda acc, x: acc * HASH_MULTIPLIER + x
    )
    anchors = _rolling_reduce(ngram_hashes, ngrams_per_window, np.minimum)[starts]

    # An anchor can repeat indefinitely in periodic text, so split its run at fixed intervals.
    window_idx = np.arange(len(starts))
    run_start = np.maximum.accumulate(
        window_idx * run_start_mask(anchors, doc_idx[starts])
    )
    first_window_idx = np.flatnonzero((window_idx - run_start) % ngrams_per_window == 0)
    lengths = np.diff(first_window_idx, append=len(starts)) + window - 1
    starts, anchors = starts[first_window_idx], anchors[first_window_idx]

    ranges = zip(starts.tolist(), (starts + lengths).tolist())
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(hashes[a:b]) for a, b in ranges), np.uint64
    )
    yield pa.record_batch(
        {
            **{name: docs[name].take(doc_idx[starts]) for name in DOCUMENT_KEY},
            "start": (starts - offsets[doc_idx[starts]]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors.view(np.int64),
            "digest": digests.view(np.int64),
            "recurs": np.isin(
                anchors, _find_recurring_values(ngram_hashes, ngrams_per_window)
            ),
        }
    )


def _rolling_reduce(values: np.ndarray, window: int, reduce_fn: Callable) -> np.ndarray:
    """Reduce each sliding window of `window` values with `reduce_fn`."""
    num_windows = len(values) - window + 1
    return functools.reduce(
        reduce_fn, (values[shift : shift + num_windows] for shift in range(window))
    )


def _find_recurring_values(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return values that recur within `max_lag` positions, to detect repeats inside a passage."""
    matches = [
        values[lag:][values[lag:] == values[:-lag]] for lag in range(1, max_lag + 1)
    ]
    return np.unique(np.concatenate(matches))


def _split_hot_anchors(
    passages: DataFrame, texts: DataFrame, window: int, crowd: int
) -> DataFrame:
    """Replace hot anchors' passages with their candidate windows, rekeyed by a full-window hash."""
    anchor_counts = passages.groupBy("anchor").agg(
        F.count_distinct("digest").alias("variety")
    )
    hot_anchors, num_hot = materialize_and_count(
        anchor_counts.filter(F.col("variety") > crowd).select("anchor")
    )
    if not num_hot:
        return passages
    words = F.slice("words", F.col("offset") + 1, window)
    windows = materialize(
        _with_words(skew_join(passages, hot_anchors, "anchor", "left_semi"), texts)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - window)))
        .select(
            *DOCUMENT_KEY,
            (F.col("start") + F.col("offset")).alias("start"),
            F.lit(window).alias("length"),
            F.xxhash64(words).alias("anchor"),
            F.xxhash64(F.lit(window), words).alias("digest"),
        )
    )
    duplicate_anchors = windows.groupBy("anchor").count().filter(F.col("count") > 1)
    candidates = skew_join(windows, duplicate_anchors, "anchor", "left_semi")
    return materialize(
        skew_join(passages, hot_anchors, "anchor", "left_anti").unionByName(candidates)
    )


def _collect_by_document(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Collect distinct values per document into an array bounded by the document's length."""
    return df.groupBy(F.struct(*DOCUMENT_KEY).alias(ROW_KEY)).agg(
        F.collect_set(value).alias(output_col)
    )


def _with_words(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each passage's `words`, splitting each document only once for all its passages."""
    passage_cols = [name for name in passages.columns if name not in DOCUMENT_KEY]
    passages_by_doc = _collect_by_document(passages, F.struct(*passage_cols), "wanted")
    tokenized = texts.join(passages_by_doc, ROW_KEY).withColumn(
        "all", extract_words(F.col("text"))
    )
    passages_with_words = F.transform(
        "wanted",
        lambda passage: passage.withField(
            "words", F.slice("all", passage.start + 1, passage.length)
        ),
    )
    return tokenized.select(f"{ROW_KEY}.*", F.inline(passages_with_words))


def _find_repeated_intervals(shard: pa.Table, window: int) -> pa.RecordBatch:
    """Return the maximal repeated intervals of at least `window` words in a shard's passages."""
    words, offsets = split_words(shard["text"].combine_chunks())
    symbols = words.dictionary_encode().indices.to_numpy()
    # Every passage matches itself. A self-match counts only if the passage had exact duplicates.
    min_occurrences = np.where(shard["has_copy"].to_numpy(), 1, 2)
    match_lengths = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, min_occurrences
    )

    starts = np.flatnonzero(match_lengths >= window)
    starts = starts[run_start_mask(starts + match_lengths[starts])]
    passage_idx = offsets_to_segment_ids(offsets)[starts]
    return pa.record_batch(
        {
            **{name: shard[name].to_numpy()[passage_idx] for name in PASSAGE_KEY},
            "offset": (starts - offsets[passage_idx]).astype(np.int32),
            "matched": match_lengths[starts],
        }
    )


def _remove_word_ranges(texts: pa.Array, repeats: pa.Array) -> dict[str, list]:
    """Merge each text's sorted word ranges and remove them from the text."""
    cleaned_texts, removed_ranges = [], []
    for text, ranges in zip(texts.to_pylist(), repeats.to_pylist()):
        merged: list[dict] = []
        for span in ranges or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        if merged:
            words = WORD_AND_SPACE_PATTERN.findall(text)
            for span in merged:
                words[span["start"] : span["end"]] = [""] * (
                    span["end"] - span["start"]
                )
            text = text[: WORD_AND_SPACE_PATTERN.search(text).start()] + "".join(words)
        cleaned_texts.append(text)
        removed_ranges.append(merged)
    return {"rest": cleaned_texts, "removed": removed_ranges}

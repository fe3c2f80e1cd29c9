import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm import reports
from cinelake.llm.batches import lengths_to_offsets
from cinelake.llm.fm_index import FMIndex
from cinelake.llm.substring_dedup import remove_duplicate_substrings
from cinelake.llm.wavelet_tree import WaveletTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_report_matches_sql,
    collect_ordered_by_id,
    documents,
    prose,
)
from tests.support import get_executed_plan

hypothesis_settings = settings(max_examples=60, deadline=None, database=None)
symbol_lists = st.lists(st.integers(0, 3), min_size=1, max_size=30)


def deduplicate_by_brute_force(texts, window):
    doc_words = [(text or "").encode().split() for text in texts]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(doc_words, doc_ngrams):
        duplicate_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        yield tuple(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )


def assert_matches_brute_force(spark, texts, ids=None, window=35, **options):
    ids = range(len(texts)) if ids is None else ids
    rows = remove_duplicate_substrings(
        documents(spark, texts, ids), window=window, **options
    ).collect()
    actual = Counter((row.doc_id, tuple(row.text.encode().split())) for row in rows)
    assert actual == Counter(zip(ids, deduplicate_by_brute_force(texts, window)))


@hypothesis_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 90), min_size=1, max_size=200))
def test_wavelet_ranks_match_naive_counts(values):
    sequence = np.unique(values, return_inverse=True)[1]
    symbols, positions = np.mgrid[: sequence.max() + 1, : len(sequence) + 1].reshape(
        2, -1
    )
    expected = [
        np.count_nonzero(sequence[:pos] == symbol)
        for symbol, pos in zip(symbols, positions)
    ]
    assert WaveletTree(sequence).rank(symbols, positions[None]).tolist() == [expected]


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    sequence = np.unique(
        np.random.default_rng(1).zipf(1.5, 50_000), return_inverse=True
    )[1]
    probs = np.bincount(sequence) / len(sequence)
    bits = sum(64 * len(vector.words) for vector, _ in WaveletTree(sequence).levels)
    assert (
        bits / len(sequence) < 1 - (probs * np.log2(probs)).sum() < np.log2(len(probs))
    )


@hypothesis_settings
@given(st.lists(symbol_lists, min_size=1, max_size=5), st.integers(1, 3))
def test_matching_statistics_match_naive_search(passages, min_occurrences):
    def longest_match_length(suffix):
        def count_occurrences(pattern):
            return sum(
                passage[i : i + len(pattern)] == pattern
                for passage in passages
                for i in range(30)
            )

        return max(
            n
            for n in range(len(suffix) + 1)
            if not n or count_occurrences(suffix[:n]) >= min_occurrences
        )

    symbols = np.unique(np.concatenate(passages), return_inverse=True)[1]
    offsets = lengths_to_offsets([len(passage) for passage in passages])
    actual = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, np.full(len(passages), min_occurrences)
    )
    assert actual.tolist() == [
        longest_match_length(passage[i:])
        for passage in passages
        for i in range(len(passage))
    ]


def test_removes_shared_passage_from_all_documents_and_preserves_whitespace(spark):
    texts = [
        "  keep\tthis a b\nc d and\nthat",
        "a b c d",
        "a b c x a  b c d e",
        "A b c d",
    ]
    result = remove_duplicate_substrings(documents(spark, texts), window=4).cache()
    assert collect_ordered_by_id(result, "text") == [
        "  keep\tthis and\nthat",
        "",
        "a b c x e",
        "A b c d",
    ]
    assert collect_ordered_by_id(result, "removed") == [
        [(2, 6)],
        [(0, 4)],
        [(4, 8)],
        [],
    ]


def test_handles_passages_near_threshold_and_edge_case_rows(spark):
    texts = list(EDGE_CASE_TEXTS)
    for length in (34, 35, 36, 80):
        shared = prose(length, length)
        texts += [
            " ".join(prose(f"{length}-{k}", 40 * k) + shared + [f"end{k}"])
            for k in (0, 1)
        ]
    for period in range(1, 40):
        for length_delta in (-1, 0, 3):
            pattern = prose(f"{period}/{length_delta}", period)
            texts.append(" ".join((pattern * 40)[: 35 + period + length_delta]))
    long_text = prose("long", 60_000)
    texts += ["ha " * 20_000, " ".join(long_text + long_text[100:150])]
    ids = list(range(len(texts)))
    duplicate_text, null_id_text, first, second = (
        " ".join(prose(seed, 50)) for seed in "abcd"
    )
    texts += [duplicate_text, duplicate_text, null_id_text, "short", first, second]
    assert_matches_brute_force(spark, texts, [*ids, -1, -1, None, None, 2**62, 2**62])


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (5, 5), (12, 2)])
def test_small_shards_and_hot_anchors_do_not_affect_results(
    shuffling_spark, window, vocabulary
):
    rng = random.Random(window)
    texts = [" ".join(prose(seed, rng.randrange(60), vocabulary)) for seed in range(80)]
    assert_matches_brute_force(
        shuffling_spark, texts, window=window, shard_words=150, crowd=8
    )


def test_handles_heavily_duplicated_passages_and_documents(shuffling_spark):
    shared = prose("shared", 40)
    texts = [prose(seed, 30) + shared + prose(-seed - 1, 30) for seed in range(300)]
    texts += [prose("copy", 50)] * 300 + [
        prose(f"own{seed}", 50) for seed in range(300)
    ]
    assert_matches_brute_force(
        shuffling_spark, [" ".join(words) for words in texts], crowd=100
    )


def test_texts_are_shuffled_once(shuffling_spark, small_lake):
    result = remove_duplicate_substrings(
        shuffling_spark.read.parquet(str(small_lake / "documents.parquet"))
    )
    assert result.collect() and "ReusedExchange [row_key" in get_executed_plan(result)


def test_report_matches_reference_sql(spark, small_lake):
    assert_report_matches_sql(reports.substring_dedup, spark, small_lake)

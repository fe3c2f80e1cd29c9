"""Language identification for documents and for spans within mixed-language documents.

A word's script limits the candidates to languages that use it. Each candidate scores the word by
its character n-grams. Single words are often ambiguous, so Viterbi decoding then finds the
highest-scoring label sequence for the whole text, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.batches import (
    with_arrow_columns,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    iter_slices,
    sanitize_text,
)
from cinelake.llm.scripts import NO_SCRIPT, ScriptWords, code_points, script_table

UNDETERMINED = "und"

# Feature hashing: character n-grams up to MAX_NGRAM_LENGTH are hashed into NUM_BUCKETS buckets.
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Probability mass distributed uniformly so that unseen n-grams have nonzero probability.
SMOOTHING = 0.01

# A script is assigned to a language if it covers at least this fraction of the language's letters.
MIN_SCRIPT_SHARE = 0.02

# Chunk size in words for Viterbi decoding, which is vectorized across chunks.
STRETCH_WORDS = 256


class LanguageModel:
    """Character n-gram model for language identification.

    `counts` has one row per language: n-gram counts by bucket, then letter counts by script. The
    model uses about 0.5 MB per language, regardless of the training set size.
    """

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        ngram_counts = counts[:, :NUM_BUCKETS]
        letter_counts = counts[:, NUM_BUCKETS:]
        probs = (1 - SMOOTHING) * ngram_counts / ngram_counts.sum(
            axis=1, keepdims=True
        ) + SMOOTHING / NUM_BUCKETS
        # Each character is scored once per n-gram length, so average to avoid overcounting it.
        self.weights = (np.log(probs) / MAX_NGRAM_LENGTH).astype(np.float32)
        self.writes = letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(
            axis=1, keepdims=True
        )

    @cached_property
    def table(self) -> np.ndarray:
        return script_table()

    def score_spellings(self, words: ScriptWords) -> np.ndarray:
        """Return each spelling's log-likelihood per language, or all zeros for unknown scripts."""
        scores = np.zeros((len(words.spellings), len(self.languages)), np.float32)
        for script in np.intersect1d(
            words.scripts, np.flatnonzero(self.writes.any(axis=0))
        ):
            spelling_ids = np.flatnonzero(words.scripts == script)
            buckets, offsets = _hash_ngrams(words.spellings.take(spelling_ids))
            scores[spelling_ids] = -np.inf
            for language in np.flatnonzero(self.writes[:, script]):
                char_scores = self.weights[language].take(buckets).sum(axis=0)
                scores[spelling_ids, language] = np.add.reduceat(
                    char_scores, offsets[:-1]
                )
        return scores


def fit_language_model(
    docs: DataFrame, *, docs_per_language: int = 5000, max_languages: int = 400
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling about `docs_per_language` rows per language.

    Sampling uses a hash of the text, so it is deterministic. Texts are deduplicated so that a
    heavily repeated one cannot inflate the sample or displace others. Rows with a null `lang`, the
    label `und` or no letters are ignored. If no rows remain, the model has no languages. Raises
    ValueError if there are more than `max_languages` distinct labels.
    """
    labelled_df = docs.select("lang", sanitize_text().alias("text")).filter(
        F.col("lang") != UNDETERMINED
    )
    doc_counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    doc_counts = dict(doc_counts_df.take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} different values"
        )
    sample_rates = F.map_from_arrays(
        F.lit(list(doc_counts)).cast("array<string>"),
        F.lit([docs_per_language / count for count in doc_counts.values()]).cast(
            "array<double>"
        ),
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(1 << 48)) / (1 << 48)
    sample_df = labelled_df.filter(
        hash_fraction < F.try_element_at(sample_rates, F.col("lang"))
    ).distinct()
    partial_counts_df = sample_df.mapInArrow(
        _count_features, "lang string, feature int, count double"
    )
    totals = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), NUM_BUCKETS + NO_SCRIPT))
    language_ids = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[language_ids, totals["feature"].to_numpy()] = totals["count"].to_numpy()
    return LanguageModel(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, switch_penalty: float = 15.0
) -> DataFrame:
    """Add the predicted language `lang_pred`, a `score` from 0 to 1, and per-language `spans`.

    Reads only the `text` column. Each span has `start` and `end` offsets in code points, a `lang`
    and a `confidence`. The score is the confidence-weighted fraction of letters in `lang_pred`
    spans, with ties broken by language sort order. Letters in unknown scripts count towards no
    language. Null texts and texts without letters get `und`, a score of 0 and no spans, as do all
    texts if the model has no languages.
    """
    spans_type = (
        "array<struct<start: bigint, end: bigint, lang: string, confidence: double>>"
    )
    return with_arrow_columns(
        docs,
        lambda texts: _identify_batch(texts, model, switch_penalty),
        f"lang_pred string, score double, spans {spans_type}",
        sanitize_text(),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.3
) -> DataFrame:
    """Return the unmodified rows whose language is identified with a score of at least `min_score`.

    If the model has no languages, only rows whose text has no letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    predictions_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions_df.filter(is_identified).select("row.*")


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label per row of `scores`, where text `i` spans `offsets[i]:offsets[i+1]`.

    The switch penalty is uniform, so a path either keeps its label or switches from the best label
    so far. The forward pass therefore only carries each label's score relative to the best,
    clipped at `-penalty`.
    """
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[offsets] = True
    chunk_offsets = np.union1d(offsets, np.arange(0, len(scores), STRETCH_WORDS))

    def get_relative_scores(positions: np.ndarray) -> np.ndarray:
        totals = prior_scores[positions] + scores[positions]
        return totals - totals.max(axis=1, keepdims=True)

    def backtrack(positions: np.ndarray) -> np.ndarray:
        prev_scores = get_relative_scores(positions - 1)
        keeps_label = (
            np.take_along_axis(prev_scores, labels[positions], axis=1) >= -penalty
        )
        return np.where(
            keeps_label, labels[positions], prev_scores.argmax(axis=1, keepdims=True)
        )

    prior_scores = np.full_like(scores, np.nan)
    prior_scores[chunk_offsets[:-1]] = 0
    _solve_recurrence(
        prior_scores,
        lambda idx: np.maximum(get_relative_scores(idx), -penalty),
        chunk_offsets[:-1],
        is_boundary[1:],
        1,
    )
    labels = np.full((len(scores), 1), -1)
    labels[chunk_offsets[1:] - 1] = get_relative_scores(chunk_offsets[1:] - 1).argmax(
        axis=1, keepdims=True
    )
    _solve_recurrence(labels, backtrack, chunk_offsets[1:] - 1, is_boundary[:-1], -1)
    return labels[:, 0]


def _solve_recurrence(
    rows: np.ndarray,
    transition: Callable,
    starts: np.ndarray,
    is_last: np.ndarray,
    step: int,
) -> None:
    """Apply `rows[i + step] = transition(i)` in place from all `starts` until convergence.

    A start in the middle of a text holds only an initial estimate. The pass from the previous start
    corrects it and continues until rows stop changing, so the result matches a single sequential
    pass from the text boundary.
    """
    while (starts := starts[~is_last[starts]]).size:
        values = transition(starts)
        changed = (values != rows[starts + step]).any(axis=1)
        starts = starts[changed] + step
        rows[starts] = values[changed]


def _hash_ngrams(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each character or word end, returning buckets and offsets.

    Buckets have one row per n-gram length. Spelling `i` spans columns `offsets[i]:offsets[i+1]`.
    """
    codes, offsets = code_points(spellings)
    codes = np.insert(codes, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    hashes = np.empty((MAX_NGRAM_LENGTH, len(codes)), np.uint32)
    context = np.zeros_like(codes)
    for length in range(MAX_NGRAM_LENGTH):
        hashes[length] = (context ^ codes) * HASH_MULTIPLIER
        context = np.roll(hashes[length] ^ hashes[length] >> 15, 1)
        context[offsets[:-1]] = (length + 1) << 24
    return hashes >> (32 - BUCKET_BITS), offsets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate feature counts per language within a partition, before the shuffle."""
    table = script_table()
    totals = defaultdict(lambda: np.zeros(NUM_BUCKETS + NO_SCRIPT))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_slices(texts):
                words = ScriptWords(texts[chunk], table)
                word_counts = np.bincount(
                    words.spelling, minlength=len(words.spellings)
                )
                buckets, offsets = _hash_ngrams(words.spellings)
                for row in buckets:
                    totals[language][:NUM_BUCKETS] += np.bincount(
                        row, word_counts[offsets_to_segment_ids(offsets)], NUM_BUCKETS
                    )
                letter_counts = np.bincount(
                    words.scripts, word_counts * words.letters, NO_SCRIPT
                )
                totals[language][NUM_BUCKETS:] += letter_counts
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {"lang": labels, "feature": feature_ids, "count": counts[feature_ids]}
        )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> dict:
    words = ScriptWords(texts, model.table)
    if not model.languages or not len(words.spelling):
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
        return {name: [value] * len(texts) for name, value in defaults.items()}
    scores = model.score_spellings(words).take(words.spelling, axis=0)
    labels = viterbi(scores, words.bounds, penalty)
    text_ids = offsets_to_segment_ids(words.bounds)

    first_word = np.flatnonzero(run_start_mask(labels, text_ids))
    last_word = np.append(first_word[1:], len(labels)) - 1
    span_scores = np.add.reduceat(scores, first_word).astype(np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[
        np.arange(len(first_word)), labels[first_word]
    ] / likelihoods.sum(axis=1)

    known_letters = (words.letters * model.writes.any(axis=0)[words.scripts])[
        words.spelling
    ]
    votes = np.zeros((len(texts), len(model.languages)))
    weights = np.add.reduceat(known_letters, first_word) * confidence
    np.add.at(votes, (text_ids[first_word], labels[first_word]), weights)
    letter_counts = np.diff(
        lengths_to_offsets(words.letters[words.spelling])[words.bounds]
    )

    label_names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            words.start[first_word],
            words.end[last_word],
            label_names.take(labels[first_word]),
            confidence,
        ],
        ["start", "end", "lang", "confidence"],
    )
    return {
        "lang_pred": label_names.take(
            np.where(letter_counts, votes.argmax(axis=1), len(model.languages))
        ),
        "score": np.minimum(votes.max(axis=1) / np.maximum(letter_counts, 1), 1.0),
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(first_word, words.bounds), spans
        ),
    }

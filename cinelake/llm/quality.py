"""Heuristic quality rules, applied as a cascade that short-circuits on the first failure.

Rule order affects runtime but not which documents are kept. Rules are therefore profiled on a
sample, and those with the highest rejection rate per unit of cost run first.
"""

from __future__ import annotations

import operator
import re
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.batches import with_arrow_columns, sanitize_text

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 8
TRAILING_ELLIPSIS_PATTERN = re.compile(r"(?:\.\.\.|…)[ \t\r]*$", re.MULTILINE)


class TextMetrics:
    """Quality metrics for a single text, computed lazily and cached."""

    def __init__(self, text: str):
        self.text, self.data = text, text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def characters(self) -> np.ndarray:
        return np.frombuffer(self.text.encode("utf-32-le"), "<U1")

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text) - self._count_any(WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self._count_any(SYMBOLS)

    @cached_property
    def n_letters(self) -> int:
        return np.count_nonzero(np.strings.isalpha(self.characters))

    @cached_property
    def n_capitals(self) -> int:
        return np.count_nonzero(np.strings.isupper(self.characters))

    @cached_property
    def n_cut_lines(self) -> int:
        """Number of lines ending in an ellipsis, which is typical of truncated previews."""
        return len(TRAILING_ELLIPSIS_PATTERN.findall(self.text))

    @cached_property
    def n_stutters(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any occurrence of a repeated `REPEAT_WINDOW`-word n-gram."""
        ngrams = list(zip(*(self.words[shift:] for shift in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        num_covered = covered_end = 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                num_covered += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
        return num_covered

    def _count_any(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))


Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each predicate returns True if the text should be rejected.
RULES: Rules = {
    "too_short": lambda text: text.n_words < 20,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words > 30 * text.n_words,
    "repeated_words": lambda text: 10 * text.n_stutters > 3 * text.n_words,
    "repeated_lines": lambda text: 2 * text.n_dup_lines > len(text.lines),
    "symbols": lambda text: 10 * text.n_symbols > text.n_words,
    "word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 15 * text.n_words,
    "few_letters": lambda text: 2 * text.n_letters < text.word_chars,
    "capitals": lambda text: 2 * text.n_capitals > text.n_letters,
    "teasers": lambda text: 10 * text.n_cut_lines > 3 * max(len(text.lines), 4),
}


class RuleEstimate(NamedTuple):
    """A rule's mean runtime and its rejection rate among documents that pass earlier rules."""

    rule: str
    seconds: float
    rejection: float


def apply_quality_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    *,
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and a column for each `TextMetrics` attribute in `measures`.

    A document is kept if no rule rejects it. Null and empty texts have no words and are too short.
    A sample of about `sample_size` documents is used only to order the rules, which determines the
    rule reported in `rejected_by` when a document fails more than one.
    """
    cascade = [
        (step.rule, rules[step.rule]) for step in plan_cascade(docs, rules, sample_size)
    ]

    def evaluate_rules(texts: pa.Array) -> dict[str, list]:
        columns: dict[str, list] = {
            name: [] for name in ["kept", "rejected_by", *measures]
        }
        for metrics in map(TextMetrics, texts.to_pylist()):
            failed_rule = next(
                (name for name, predicate in cascade if predicate(metrics)), None
            )
            columns["kept"].append(failed_rule is None)
            columns["rejected_by"].append(failed_rule)
            for name in measures:
                columns[name].append(getattr(metrics, name))
        return columns

    schema = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} bigint" for name in measures),
    ]
    return with_arrow_columns(docs, evaluate_rules, ", ".join(schema), sanitize_text())


def plan_cascade(
    docs: DataFrame, rules: Rules = RULES, sample_size: int = 2000
) -> list[RuleEstimate]:
    """Profile each rule independently on a sample and return the estimates in execution order.

    Rules overlap, so each rejection rate counts only documents that pass all earlier rules.
    """

    def profile_rules(texts: pa.Array) -> dict[str, list]:
        failed, seconds = [], []
        for text in texts.to_pylist():
            failed.append([])
            seconds.append([])
            for name, predicate in rules.items():
                metrics = TextMetrics(text)
                start_time = time.thread_time()
                if predicate(metrics):
                    failed[-1].append(name)
                seconds[-1].append(time.thread_time() - start_time)
        return {"failed": failed, "seconds": seconds}

    sample = docs.select("text").sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=0
    )
    profiled = with_arrow_columns(
        sample,
        profile_rules,
        "failed array<string>, seconds array<double>",
        sanitize_text(),
    )
    total_seconds = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    stats = profiled.groupBy("failed").agg(F.count("*"), total_seconds).collect()

    num_sampled = max(sum(count for _, count, _ in stats), 1)
    costs = {
        name: max(sum(seconds[i] for _, _, seconds in stats) / num_sampled, 1e-9)
        for i, name in enumerate(rules)
    }
    return order_rules(costs, {frozenset(failed): count for failed, count, _ in stats})


def order_rules(
    costs: Mapping[str, float], doc_counts: Mapping[frozenset, int]
) -> list[RuleEstimate]:
    """Order rules by rejection rate per unit cost, given document counts by set of failed rules."""
    remaining, cascade = dict(costs), []
    while remaining:
        num_docs = max(sum(doc_counts.values()), 1)
        rejections = {
            name: sum(doc_counts[failed] for failed in doc_counts if name in failed)
            for name in remaining
        }
        estimates = [
            RuleEstimate(name, remaining[name], rejections[name] / num_docs)
            for name in remaining
        ]
        best = max(
            estimates, key=lambda est: (est.rejection / est.seconds, -est.seconds)
        )
        cascade.append(best)
        del remaining[best.rule]
        doc_counts = {
            failed: n for failed, n in doc_counts.items() if best.rule not in failed
        }
    return cascade

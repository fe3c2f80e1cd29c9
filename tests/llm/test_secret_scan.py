# All credentials in this file are fake test values.

import hashlib
import random
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm import reports
from cinelake.llm.guess_cost import (
    find_min_cost_segments,
    guess_cost,
    patterns_by_end,
    rank_words,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents

WORD_RANKS = rank_words(["horse", "battery", "forgotten"])
HEX = "0f9e8d7c6b5a49382716fedc"


def fixed_formats_by_brute_force(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    lowercase_text = text.encode().lower().decode()
    spans = [
        (*match.span(), "assign", 6)
        for match in re.finditer(assignment_pattern, lowercase_text)
        if len(match[2]) > 5
    ]
    spans += [
        (*match.span(), "access", 20) for match in re.finditer("AKIA[A-Z0-9]+", text)
    ]
    spans += [(*match.span(), "hex", 24) for match in re.finditer("[0-9a-f]+", text)]
    spans.sort(key=lambda span: span[0])
    return [
        f"{kind}:{start}:{end}"
        for start, end, kind, min_length in spans
        if end - start >= min_length
    ]


@pytest.mark.parametrize(
    "value, parts",
    [
        ("HorseBattery", [("word", "Horse"), ("word", "Battery")]),
        ("p@ssw0rd1987-03-21", [("word", "p@ssw0rd"), ("date", "1987-03-21")]),
        ("yrettab", [("word", "yrettab")]),
        ("dragondragondragon", [("word", "dragon"), ("repeat", "dragondragon")]),
        ("qwertyuiop#7", [("walk", "qwertyuiop"), ("brute_force", "#7")]),
        ("1qaz2wsx", [("walk", "1qaz"), ("walk", "2wsx")]),
        ("", []),
    ],
)
def test_finds_min_cost_segmentation(value, parts):
    segments = find_min_cost_segments(value, WORD_RANKS)
    assert [
        (segment.pattern, value[segment.start : segment.end]) for segment in segments
    ] == parts


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["my", "Key", "asd", "1999", "aa", "12", "é", "ß"]), max_size=4
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)
    patterns = list(patterns_by_end(value, WORD_RANKS))

    def enumerate_costs(end):
        if not end:
            return [0.0]
        steps = [
            (end - 1, 1.0),
            *((segment.start, segment.cost) for segment in patterns[end - 1]),
        ]
        return [
            prefix_cost + cost
            for start, cost in steps
            for prefix_cost in enumerate_costs(start)
        ]

    assert guess_cost(value, WORD_RANKS) == pytest.approx(
        min(enumerate_costs(len(value)))
    )


def test_guess_cost_uses_bounded_memory_per_character():
    value = "".join(random.Random(1).choices("0112", k=10_000))
    tracemalloc.start()
    try:
        assert guess_cost(value, WORD_RANKS) > 1000
        assert tracemalloc.get_traced_memory()[1] < 24 * len(value)
    finally:
        tracemalloc.stop()


def test_report_matches_brute_force_for_fixed_formats(spark):
    rng = random.Random(3)
    parts = [
        "Token",
        "API_key",
        "paſſword",
        "secret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    parts += [HEX, HEX[:12], "ABCDEFGH12", "x.y-z"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "word " * 200_000 + f"secret={HEX * 200}"]
    for row in reports.secret_scan(
        spark, {"documents": documents(spark, texts)}
    ).collect():
        expected_spans = fixed_formats_by_brute_force(texts[row.doc_id] or "")
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )

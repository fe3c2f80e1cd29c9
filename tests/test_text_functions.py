import random
import re

import pytest
from pyspark.sql import functions as F

from cinelake.functions import sql_text, text
from tests.support import create_frame

# Fragments that are concatenated at random to build synthetic model replies.
TEXT_FRAGMENTS = [
    *"\n\n\r\t ;`x\xa0\u3000\u2028\x85\x0b",
    "\r\n",
    "```",
    "```sql",
    "SELECT 1",
    "seLect",
]


def evaluate(spark, function, texts):
    df = create_frame(spark, "position int, text string", enumerate(texts))
    return [row[1] for row in sorted(df.select("position", function("text")).collect())]


@pytest.fixture(scope="module")
def random_replies():
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5_000)
    ]


def reference_strip_fences(reply):
    return "\n".join(re.findall(r"(?m)^(?![^\S\n]*```).*$", reply)).strip()


@pytest.mark.parametrize(
    "function, given, expected",
    [
        (sql_text.strip_fences, None, ""),
        (
            sql_text.strip_fences,
            "  ```sql\r\nSELECT 1\r\nFROM t\r\n  ```",
            "SELECT 1\r\nFROM t",
        ),
        (sql_text.strip_fences, "```sql SELECT 1```", ""),
        (sql_text.extract_select, "Here: select 1 ; ", "select 1"),
        (sql_text.extract_select, "SELECT 1;\nDone.", "SELECT 1;\nDone."),
        (sql_text.extract_select, "DROP VIEW t;;", "DROP VIEW t;"),
        (sql_text.is_select, "sElEcT 1", True),
        (sql_text.is_select, "-- note\nSELECT 1", False),
        (sql_text.has_error_marker, "fine\nSQL ERROR", True),
        (sql_text.has_error_marker, "error: none", False),
        (sql_text.has_error_marker, None, False),
        (sql_text.mask_literals, r"t1.a IN ('O\'x', 2.5, 'i''s')", "t1.a IN (?, ?, ?)"),
        (text.unix_line_ends, "a\r\r\nb\n", "a\n\nb\n"),
        (text.one_line, "a\r\nb", "a\r b"),
        (text.trim, "\u2003\u200ba\x00\u205f", "\u200ba\x00"),
    ],
)
def test_text_function_returns_expected_value(spark, function, given, expected):
    assert evaluate(spark, function, [given]) == [expected]


def test_strip_fences_matches_reference_and_is_idempotent(spark, random_replies):
    cleaned = evaluate(spark, sql_text.strip_fences, random_replies)
    assert cleaned == [reference_strip_fences(reply) for reply in random_replies]
    assert evaluate(spark, sql_text.strip_fences, cleaned) == cleaned


def test_extract_select_matches_reference(spark, random_replies):
    def reference_extract_select(reply):
        body = reference_strip_fences(
            "\n".join(reply.splitlines()) if "```" in reply else reply
        )
        return re.fullmatch(r"(?is)(?:.*?(?=select))?(.*?)\s*;?", body)[1]

    cleaned = evaluate(spark, sql_text.extract_select, random_replies)
    assert cleaned == [reference_extract_select(reply) for reply in random_replies]


def test_long_replies_are_cleaned_without_truncation(spark):
    statement = "SELECT '" + "a''" * 100_000 + "'" + " " * 300_000 + "FROM t"
    reply = "\n" * 100_000 + "```\n" + "prose " * 100_000 + statement + ";\n```"
    assert evaluate(spark, sql_text.extract_select, [reply]) == [statement]
    [masked] = evaluate(spark, sql_text.mask_literals, [statement])
    assert masked.split() == ["SELECT", "?", "FROM", "t"]


def test_whitespace_constant_matches_unicode_property(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    flags = evaluate(
        spark, lambda column: F.col(column).rlike(r"\p{IsWhite_Space}"), characters
    )
    assert (
        "".join(char for char, flag in zip(characters, flags) if flag)
        == text.WHITESPACE
    )

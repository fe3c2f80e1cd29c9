"""Column expressions for cleaning and classifying LLM-generated SQL and its execution output."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.text import null_to_empty, trim

FENCE = "```"

# Matches an opening or closing Markdown fence line. (?d) makes LF the only line terminator.
FENCE_LINE_PATTERN = rf"(?dm)^[\p{{IsWhite_Space}}&&[^\n]]*+{FENCE}.*\n?"

# Case-sensitive substrings that the retry check uses to detect a failed execution.
ERROR_MARKERS = (
    "SQL ERROR",
    "ERROR:",
    "Table or view not found",
    "cannot resolve",
    "AnalysisException",
    "ParseException",
)

# Matches a string literal (with backslash or doubled-quote escapes) or a standalone number.
LITERAL_PATTERN = r"(?s)'(?:[^'\\]++|\\.|'')*+'|(?<![\w.])\d++(?:\.\d++)?"


def strip_fences(reply: Column | str) -> Column:
    """Remove Markdown fence lines and trim whitespace. Null becomes an empty string."""
    return trim(F.regexp_replace(null_to_empty(reply), FENCE_LINE_PATTERN, ""))


def extract_select(reply: Column | str) -> Column:
    """Remove code fences, any text before the first "select", and one trailing semicolon.

    If the reply contains a fence, line endings are normalized to LF first. Leading text is
    preserved when there is no "select".
    """
    text = null_to_empty(reply)
    normalized = F.when(
        text.contains(FENCE), F.regexp_replace(text, r"\R", "\n")
    ).otherwise(text)
    statement = F.regexp_replace(strip_fences(normalized), r"(?is)\A.*?(?=select)", "")
    return trim(F.regexp_replace(statement, r";\z", ""))


def is_select(sql: Column | str) -> Column:
    """Check whether cleaned SQL starts with SELECT (any case), as read-only validation requires."""
    return F.regexp_like(null_to_empty(sql), F.lit(r"(?i)\Aselect"))


def has_error_marker(output: Column | str) -> Column:
    """Check whether execution output contains any of `ERROR_MARKERS`. Returns false for null."""
    text = null_to_empty(output)
    return functools.reduce(
        operator.or_, [text.contains(marker) for marker in ERROR_MARKERS]
    )


def ends_with_limit(sql: Column | str, limit: int) -> Column:
    """Check whether the statement ends with `LIMIT <limit>`. Returns false for null."""
    return F.regexp_like(null_to_empty(sql), F.lit(rf"(?i)limit\s++{limit}[\s;]*+\z"))


def extract_identifiers(sql: Column | str) -> Column:
    """Extract all tokens of ASCII letters, digits and underscores, including table names."""
    return F.regexp_extract_all(sql, F.lit(r"\w+"), 0)


def mask_literals(sql: Column | str) -> Column:
    """Replace string and numeric literals with `?` to produce a query template."""
    return F.regexp_replace(sql, LITERAL_PATTERN, "?")

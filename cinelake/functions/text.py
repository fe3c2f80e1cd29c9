"""String trimming, truncation and concatenation. Lengths are in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return null_to_empty(text) != ""


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def unix_line_ends(text: Column | str) -> Column:
    """Normalize CRLF and CR line endings to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def one_line(text: Column | str) -> Column:
    """Replace each line feed with a space."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def truncate(text: Column | str, width: int, ellipsis: str = "") -> Column:
    """Truncate text longer than `width` to exactly that length, including `ellipsis`."""
    truncated = F.concat(F.substring(text, 1, width - len(ellipsis)), F.lit(ellipsis))
    return F.when(F.length(text) > width, truncated).otherwise(
        F.substring(text, 1, width)
    )


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space separator, skipping nulls."""
    return F.concat_ws(" ", first_name, last_name)

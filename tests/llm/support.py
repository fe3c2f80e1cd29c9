"""Test helpers and small corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from cinelake.plain_sql import plain_sql
from tests.support import (
    SPARK_TYPE_OF_DUCKDB_TYPE,
    create_frame,
    sort_rows,
    collect_sorted,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 34 !?",
    "  Spaced\tout\x0bby\x0call\r\nkinds  ",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here\x85or\x1fthere",
    "\N{COMBINING ACUTE ACCENT}",
    "İstanbul ΟΔΟΣ Straße cafe\N{COMBINING ACUTE ACCENT} 中文字 😀😀 \0 nul",
]

# Syllables for four synthetic languages, two of which share a script.
SYLLABLES = {
    "soft": "la li lo ma mi na ni é".split(),
    "hard": "krz tsk pf grr zt kö".split(),
    "east": "да не ко ли ст ра".split(),
    "south": "कि ता मे रा हैं".split(),
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def documents(spark, texts, ids=None):
    """Create a documents DataFrame from `texts`. IDs default to each text's index."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_frame(spark, "doc_id bigint, text string", rows)


def prose(seed, num_words, vocab_size=100_000):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def collect_ordered_by_id(df, column, key="doc_id"):
    """Collect the values of `column`, ordered by `key`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[key])]


def read_table_column(lake, table, column):
    return pq.read_table(lake / f"{table}.parquet")[column].to_pylist()


def assert_report_matches_sql(report, spark, lake):
    with duckdb.connect() as conn:
        conn.read_parquet(str(lake / "documents.parquet")).create_view("documents")
        expected = conn.sql(plain_sql(report))
        expected_types = [
            SPARK_TYPE_OF_DUCKDB_TYPE[str(dtype)] for dtype in expected.types
        ]
        result_df = report(spark, lake)
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert collect_sorted(result_df) == sort_rows(expected.fetchall())

"""Read and write UTF-8 CSV files with a header, using RFC 4180 quoting so any text round-trips."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Quotes are escaped by doubling, so backslashes are treated as literal characters.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # With the default value, the reader silently drops NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 250_000

BYTE_ORDER_MARK = "\ufeff"


def write_csv(df: DataFrame, path: str | os.PathLike) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(
        os.fspath(path), quoteAll=True
    )


def read_csv(spark: SparkSession, path: str | os.PathLike, schema: str) -> DataFrame:
    """Read a CSV file or directory, matching columns by position. Files may start with a BOM."""
    return spark.read.options(**DIALECT).csv(
        os.fspath(path), schema=schema, multiLine=True
    )


def read_csv_header(spark: SparkSession, path: str | os.PathLike) -> list[str]:
    """Return the header column names of a CSV file, or of the first file in a directory."""
    columns = spark.read.options(**DIALECT).csv(os.fspath(path), multiLine=True).columns
    return [name.removeprefix(BYTE_ORDER_MARK).strip('" ') for name in columns]

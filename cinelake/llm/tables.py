"""Load training corpus tables and resolve tokenizer file paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.size import fits_one_split
from cinelake.sources.tables import Lake, resolve_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def load(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Load a corpus table with all its columns. `SCHEMAS` lists the columns the jobs require.

    Text processing is CPU-intensive, so a single-split table is repartitioned across all cores.
    """
    source = resolve_table(lake, table)
    if isinstance(source, DataFrame):
        return source
    df = spark.read.parquet(os.fspath(source))
    if len(df.inputFiles()) == 1 and fits_one_split(df):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def resolve_tokenizer_path(file: str | os.PathLike) -> str:
    """Resolve a bare file name against `$TOKENIZER_DIR`. Other paths are returned unchanged."""
    if os.path.dirname(file):
        return os.fspath(file)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the whole path of {file}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], file)

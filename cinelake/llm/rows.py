"""Join per-document results back to their source rows, regardless of any extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.batches import columns_except

ROW_KEY = "row_key"


def row_key() -> Column:
    """Build a non-null join key from `doc_id` and a text hash that disambiguates duplicate ids."""
    # Match the key's type after materialization. Otherwise a join would partition by a cast of
    # the key, and a later operation on the key itself would trigger another shuffle.
    stored_type = "struct<doc_id: bigint, text_hash: bigint>"
    return F.struct("doc_id", F.xxhash64("text")).cast(stored_type).alias(ROW_KEY)


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs` to a materialized table with one row per `ROW_KEY`.

    Columns from `results` replace those of the same name in `docs`. Materialization gives Spark
    accurate size statistics, so it broadcasts the table if it is within the threshold. Otherwise
    it can split skewed partitions, since no aggregation precedes the join.
    """
    joined = docs.select(F.struct("*").alias("row"), row_key()).join(
        results, ROW_KEY, how
    )
    result_cols = [name for name in joined.columns if name not in ("row", ROW_KEY)]
    doc_cols = docs.select(columns_except(docs, result_cols)).columns
    return joined.select(
        *(F.col("row").getField(name).alias(name) for name in doc_cols), *result_cols
    )

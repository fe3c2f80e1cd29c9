"""Convert raw documents to packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py LAKE OUTPUT

`LAKE` contains the `documents` and `benchmark` tables. Each stage takes the session, the previous
stage's output, and the lake. All stages except the last preserve the input schema. Each result
is materialized as Parquet, so a failure recomputes at most one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.decontamination import drop_contaminated
from cinelake.llm.language_id import drop_unidentified, fit_language_model
from cinelake.llm.packing import pack_documents
from cinelake.llm.secret_scan import MASK, common_words, redact_secrets
from cinelake.llm.simhash import drop_near_duplicates
from cinelake.llm.tables import load
from cinelake.session import build_session
from cinelake.sources.tables import Lake
from cinelake.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Lake
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Lake
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Lake
) -> DataFrame:
    """Drop documents that contain a benchmark passage. An empty benchmark drops nothing."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: Lake) -> DataFrame:
    """Mask credentials and recompute `n_chars` for masked texts. Other rows are unchanged."""
    redacted_df = redact_secrets(docs, common_words(docs))
    redacted_length = F.when(F.col("text").contains(MASK), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Lake) -> DataFrame:
    """Return one row per document chunk with its token IDs, their CRC-32, and sequence position."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Lake) -> DataFrame:
    """Run all stages on the lake's documents. Empty input produces an empty result."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "lake", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.lake).write.parquet(arguments.output)

"""Audit reports that run each operator on a full lake table and summarize its output.

The operators return texts, spans, ids and files. These reports reduce them to counts and digests
for comparing runs or corpus versions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import extract_words
from cinelake.llm.decontamination import flag_contamination
from cinelake.llm.html_extraction import extract_main_text
from cinelake.llm.language_id import fit_language_model, identify_languages
from cinelake.llm.packing import SEQUENCE_TOKENS, pack_documents
from cinelake.llm.quality import apply_quality_rules
from cinelake.llm.secret_scan import FORMATS, common_words, scan_secrets
from cinelake.llm.simhash import near_duplicate_groups
from cinelake.llm.substring_dedup import remove_duplicate_substrings
from cinelake.llm.tables import load
from cinelake.llm.token_counts import DEFAULT_TOKENIZER, count_tokens
from cinelake.llm.warc_captures import assemble_captures, resolve_revisits
from cinelake.llm.warc_files import read_warc, write_warc
from cinelake.sources.tables import Lake
from cinelake.sources.workspace import scratch_folder


def substring_dedup(spark: SparkSession, lake: Lake, *, window: int = 35) -> DataFrame:
    """Report each document's total and removed word counts and the remaining words' SHA-256."""
    deduped = remove_duplicate_substrings(load(spark, lake, "documents"), window=window)
    num_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    word_stats = deduped.select(
        "doc_id",
        extract_words(F.col("text")).alias("kept"),
        num_removed.alias("n_removed"),
    )
    return word_stats.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, lake: Lake) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, plus counts and a digest for `FORMATS`."""
    docs = load(spark, lake, "documents")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        labels = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return scan_secrets(docs, common_words(docs)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FORMATS
        ),
        F.sha2(format_spans(filter_secrets(*FORMATS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def html_extraction(spark: SparkSession, lake: Lake) -> DataFrame:
    """Report each page's main text and its length in code points."""
    return extract_main_text(load(spark, lake, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_counts(
    spark: SparkSession,
    lake: Lake,
    *,
    tokenizer: str = DEFAULT_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """Report each document's UTF-8 byte and token counts and whether it exceeds `limit` tokens."""
    return count_tokens(load(spark, lake, "documents"), tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def sequence_packing(
    spark: SparkSession,
    lake: Lake,
    *,
    tokenizer: str = DEFAULT_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Report each chunk's position in the training sequences and the CRC-32 of its token ids."""
    docs = load(spark, lake, "documents")
    return pack_documents(docs, tokenizer, capacity=capacity, with_ids=False)


def quality_rules(spark: SparkSession, lake: Lake) -> DataFrame:
    """Report each document's metrics, whether it is short or repetitive, and whether it is kept."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(load(spark, lake, "documents"), measures=measures)
    num_words = F.col("n_words")
    base_failed = (num_words < 20) | (100 * F.col("n_repeat_words") > 30 * num_words)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def decontamination(spark: SparkSession, lake: Lake) -> DataFrame:
    """Report whether each document overlaps the benchmark, with matching item and token counts."""
    docs = load(spark, lake, "documents").select("doc_id", "text")
    return flag_contamination(docs, load(spark, lake, "benchmark")).drop("text")


def simhash_near_dedup(
    spark: SparkSession, lake: Lake, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Report each document's hex fingerprint and the minimum id in its near-duplicate group."""
    docs = load(spark, lake, "documents")
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def warc_round_trip(
    spark: SparkSession, lake: Lake, *, folder: str | os.PathLike | None = None
) -> DataFrame:
    """Write pages to WARC, read them back, and report each page's payload and record metadata."""
    folder = folder or scratch_folder(spark)
    write_warc(load(spark, lake, "pages"), folder)
    captures = resolve_revisits(
        assemble_captures(read_warc(spark, folder, payloads=False))
    )

    def extract_page_id(metadata_col: str) -> Column:
        return F.try_element_at(
            F.get(metadata_col, 0)["fields"], F.lit("page-id")
        ).cast("bigint")

    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        F.coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        F.col("response.type").alias("record_type"),
        extract_page_id("original.metadata").alias("refers_to"),
    )


def language_id(spark: SparkSession, lake: Lake) -> DataFrame:
    """Report each document's predicted language and score, holding out a third from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = load(spark, lake, "documents").select(
        "doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )

"""Group WARC records into captures: a response with its request and metadata records.

Crawlers link these records with `WARC-Concurrent-To`, but the link direction varies and the records
may be in different archives. Records are therefore joined by id in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import skew_join
from cinelake.sources.workspace import materialize, materialize_and_count

RESPONSE_TYPES = ["response", "revisit", "resource"]
RELATED_RECORD_TYPES = ["request", "metadata"]
PAYLOAD_COLUMNS = ["payload_bytes", "payload_digest", "payload"]


def assemble_captures(records: DataFrame, *, row_records: int = 1000) -> DataFrame:
    """Group the records from `read_warc` into one row per capture.

    `capture_id` is the id of the `response`, which may also be a revisit or resource record. The
    `requests` and `metadata` arrays, sorted by id, hold the records linked to it directly or via
    one other such record. A record linked to several responses is assigned to the nearest, with
    ties broken by smallest id. A record linked to none forms its own capture with a null response.

    A faulty crawler may link a large share of all records to one response. Such a skewed capture
    is split into rows of about `row_records` records, numbered by `part`, with the response in
    part 0. All other captures have only part 0.

    Records are deduplicated by id. Records with a null id or of any other type are dropped.
    """
    valid_records = records.filter(
        F.col("type").isin(RESPONSE_TYPES + RELATED_RECORD_TYPES)
    ).dropna(subset="record_id")
    deduplicated = materialize(valid_records.dropDuplicates(["record_id"]))
    record_structs = deduplicated.select(
        "record_id", "type", F.struct("*").alias("record")
    )
    assigned = record_structs.join(
        _with_parts(_resolve_capture_ids(deduplicated), row_records),
        "record_id",
        "left",
    )

    is_response = F.col("type").isin(RESPONSE_TYPES)
    capture_id = F.coalesce(F.when(~is_response, F.col("capture_id")), "record_id")
    part = F.coalesce(F.when(~is_response, F.col("part")), F.lit(0))

    def collect_records(*types: str) -> Column:
        collected = F.collect_list(F.when(F.col("type").isin(*types), F.col("record")))
        return F.array_sort(
            collected, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    return assigned.groupBy(capture_id.alias("capture_id"), part.alias("part")).agg(
        F.get(collect_records(*RESPONSE_TYPES), 0).alias("response"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, the payload and `metadata` of the capture that each revisit refers to.

    The column is null for non-revisits and when the referenced capture is not in the archives.
    """
    materialized = materialize(captures.drop("original"))
    originals = materialized.filter(F.col("response.type") != "revisit").select(
        F.col("capture_id").alias("refers_to"),
        F.struct(*(f"response.{name}" for name in PAYLOAD_COLUMNS), "metadata").alias(
            "original"
        ),
    )
    rows = materialized.select(F.struct("*").alias("row"), "response.refers_to")
    has_reference = (
        F.col("row.response.type").eqNullSafe("revisit")
        & F.col("refers_to").isNotNull()
    )
    resolved = skew_join(rows.filter(has_reference), originals, "refers_to", "left")
    all_captures = resolved.unionByName(
        rows.filter(~has_reference), allowMissingColumns=True
    )
    return all_captures.select("row.*", "original")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each `record_id` within two hops of a response to a `capture_id`, shuffling only ids."""
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.union(references.select("other", "record_id"))
    response_ids = records.filter(F.col("type").isin(RESPONSE_TYPES)).select(
        F.col("record_id").alias("other")
    )
    response_edges = skew_join(edges, response_ids, "other", "left_semi")
    min_capture_id = F.min("capture_id").alias("capture_id")
    candidates = response_edges.withColumnRenamed("other", "capture_id")
    one_hop = materialize(candidates.groupBy("record_id").agg(min_capture_id))

    resolved_ids = one_hop.select("record_id").union(response_ids)
    unresolved_edges = materialize(
        skew_join(edges, resolved_ids, "record_id", "left_anti")
    )
    two_hop = skew_join(unresolved_edges, one_hop.toDF("other", "capture_id"), "other")
    return one_hop.union(materialize(two_hop.groupBy("record_id").agg(min_capture_id)))


def _with_parts(capture_ids: DataFrame, row_records: int) -> DataFrame:
    """Add `part`, the hash bucket of each record within its capture."""
    # Group by a hash of the id to keep the shuffled rows small.
    hashed = capture_ids.withColumn("capture", F.xxhash64("capture_id"))
    part_counts = hashed.groupBy("capture").agg(
        F.ceil(F.count("*") / row_records).alias("parts")
    )
    oversized, oversized_count = materialize_and_count(
        part_counts.filter(F.col("parts") > 1)
    )
    if not oversized_count:
        return capture_ids.withColumn("part", F.lit(0))
    part = F.pmod(F.xxhash64("record_id"), F.col("parts")).cast("int").alias("part")
    return skew_join(hashed, oversized, "capture", "left").select(
        *capture_ids.columns, part
    )

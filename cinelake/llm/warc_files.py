"""Write pages to `.warc.gz` archives and read records from them.

All I/O goes through Spark's text data source, so any file system that Spark supports works, task
retries leave no duplicate output, and no archive is loaded fully into memory.
"""

from __future__ import annotations

import datetime
import hashlib
import itertools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.llm.batches import (
    SLICE_BYTES,
    flatten_bytes,
    run_start_mask,
    iter_slices,
    sanitize_text,
)
from cinelake.llm.warc_format import (
    BLANK_LINE,
    format_fields,
    format_record,
    parse_fields,
    parse_records,
    sha1_base32,
)
from cinelake.operators.joins import skew_join
from cinelake.sources.storage import Location
from cinelake.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, "
    "target_uri string, date string, http_head string, fields map<string, string>, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    output_dir: str | os.PathLike,
    *,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> None:
    """Write each page as a request, a response and a metadata record to a new directory.

    The payload is `html` encoded as UTF-8, with null treated as empty. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the largest (`page_id`, `url`) gets
    the response, and the others get a revisit record that refers to it. The metadata record holds
    the `page_id`. A null `page_id` or `url` is omitted. Duplicate rows produce records with the
    same ids. Each record is a separate gzip member.
    """
    timestamp = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    # Deduplicate by SHA-256 because SHA-1 has known collisions.
    payloads = pages.select(
        F.struct("page_id", "url").alias("page"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    dedup_candidates = payloads.filter(F.length("payload") >= min_revisit_bytes)
    canonical_pages = dedup_candidates.groupBy("content").agg(
        F.max("page").alias("holder"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(
        canonical_pages.filter(F.col("copies") > 1).drop("copies")
    )
    captures = skew_join(payloads, duplicate_groups, "content", "left")

    def compress_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["payload"]):
                records = (
                    _build_capture_records(row, date)
                    for row in batch[row_slice].to_pylist()
                )
                lines = [_gzip_line(capture, compression_level) for capture in records]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = captures.mapInArrow(compress_batches, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.text(os.fspath(output_dir), compression="none", lineSep="\0")
    location = Location(pages.sparkSession, output_dir)
    for name, size in location.entries().items():
        if size and name.endswith(".txt"):
            (location / name).move_to(location / f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession,
    input_dir: str | os.PathLike,
    *,
    payloads: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read the `.warc.gz` files under a directory into one `RECORD_SCHEMA` row per record.

    HTTP messages are split into `http_head` and the raw, undecoded `payload`. The size and base32
    SHA-1 are computed from the bytes read. `fields` is populated for metadata and warcinfo records.
    If `payloads` is false, the `payload` column is null.

    A corrupt record, or a response whose payload does not match its declared SHA-1, fails the job.
    If `strict` is false, the rest of that archive is skipped instead, and a row of type "damaged"
    reports the archive and reason in `fields`. A corrupt gzip stream always fails the job because
    it is indistinguishable from a storage failure.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive, chunks in itertools.groupby(
            _iter_file_chunks(batches), key=lambda item: item[0]
        ):
            try:
                for header, block in parse_records(chunk for _, chunk in chunks):
                    rows.append(_record_to_row(header, block, payloads))
                    buffered_bytes += len(block) + 500
                    if buffered_bytes > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except ValueError as error:
                if strict:
                    raise ValueError(f"{archive}: {error}") from error
                fields = {"archive": archive, "reason": str(error)}
                rows.append({"type": "damaged", "fields": fields})
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Gzip files are not splittable, so one task reads all of a file's chunks in order.
    raw_chunks = spark.read.text(
        os.fspath(input_dir),
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    data = F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE))
    archive_chunks = raw_chunks.select(
        F.col("_metadata.file_path").alias("archive"), data.alias("data")
    )
    return archive_chunks.mapInArrow(parse_batches, RECORD_SCHEMA)


def _build_capture_records(row: dict, date: str) -> list[bytes]:
    page = row["page"]
    canonical_page = row["holder"] or row["page"]
    payload = row["payload"]

    def make_record_id(target_page: dict, role: str) -> str:
        name = repr(
            (date, row["content"], target_page["page_id"], target_page["url"], role)
        ).encode()
        return f"<{uuid.UUID(bytes=hashlib.sha1(name).digest()[:16], version=5).urn}>"

    def build_record(
        record_type: str, role: str, content_type: str, fields: dict, block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page, role),
            "WARC-Date": date,
        }
        target_fields = {"WARC-Target-URI": page["url"], "Content-Type": content_type}
        return format_record(common_fields | target_fields | fields, block)

    host, _, path = (
        (page["url"] or "").partition("#")[0].split("://", 1)[-1].partition("/")
    )
    request = b"GET /%b HTTP/1.1\r\n%b\r\n" % (
        b"%20".join(path.encode().split()),
        format_fields({"Host": host}),
    )
    response_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = b"HTTP/1.1 200 OK\r\n%b\r\n" % format_fields(response_headers)

    record_type, block = "response", http_head + payload
    fields = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if canonical_page != page:
        record_type, block = "revisit", http_head
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(canonical_page, "answer")
        fields["WARC-Refers-To-Target-URI"] = canonical_page["url"]
        fields["WARC-Refers-To-Date"] = date
    link_fields = {"WARC-Concurrent-To": make_record_id(page, "answer")}
    metadata = format_fields({"page-id": page["page_id"]})
    return [
        build_record(
            "request",
            "request",
            "application/http; msgtype=request",
            link_fields,
            request,
        ),
        build_record(
            record_type, "answer", "application/http; msgtype=response", fields, block
        ),
        build_record(
            "metadata", "metadata", "application/warc-fields", link_fields, metadata
        ),
    ]


def _gzip_line(records: list[bytes], level: int) -> bytes:
    """Compress each record as a gzip member and concatenate them, dropping the final zero byte.

    The text writer restores that byte as the line separator. A gzip member ends with the high byte
    of its uncompressed size, which is zero here because the last record is small.
    """
    return b"".join(zlib.compress(record, level, wbits=31) for record in records)[:-1]


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        file_ids = batch["archive"].dictionary_encode().indices.to_numpy()
        file_boundaries = [
            *np.flatnonzero(run_start_mask(file_ids)).tolist(),
            len(batch),
        ]
        for start, end in itertools.pairwise(file_boundaries):
            yield batch["archive"][start].as_py(), data[offsets[start] : offsets[end]]


def _record_to_row(header: dict[str, str], block: bytes, include_payload: bool) -> dict:
    record_type = header.get("warc-type")
    content_type = header.get("content-type", "")
    http_head, payload = None, block
    if content_type.startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    digest = sha1_base32(payload)
    algorithm, _, declared_digest = header.get("warc-payload-digest", "").partition(":")
    can_verify = (
        record_type == "response"
        and algorithm == "sha1"
        and len(declared_digest) == len(digest)
    )
    if (
        can_verify
        and declared_digest.upper() != digest
        and b"chunked" not in (http_head or b"").lower()
    ):
        raise ValueError(
            f"The payload of {header.get('warc-record-id')} has the wrong digest"
        )
    return {
        "record_id": header.get("warc-record-id"),
        "type": record_type,
        "concurrent_to": header.get("warc-concurrent-to", "").split(),
        "refers_to": header.get("warc-refers-to"),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "http_head": http_head and http_head.decode(errors="replace"),
        "fields": (
            parse_fields(block) if content_type == "application/warc-fields" else None
        ),
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload if include_payload else None,
    }

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.errors import PythonException

from cinelake.llm import reports
from cinelake.llm.tables import SCHEMAS
from cinelake.llm.warc_captures import assemble_captures, resolve_revisits
from cinelake.llm.warc_files import read_warc, write_warc
from tests.support import create_frame, sort_rows, collect_sorted

FORGED_RECORD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
PAGES = [
    (1, "https://a.example/one?q=1#top", "<p>same</p>"),
    (9, "https://a.example/two", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (None, "https://a.example/nameless", "<p>same</p>"),
    (2, "https://b.example/é x\r\nWARC-Type: forged", "é😀\0\r"),
    (3, "", None),
    (5, "no scheme", ""),
    (6, "https://c.example", FORGED_RECORD),
    (7, "https://c.example/long", "long \r\n" * 800_000),
    (-8, "https://c.example/twice", "\r\n"),
]


def record(record_id, record_type, *concurrent_ids, block=b"", extra=""):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    optional_headers = (
        "".join(
            f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_ids
        )
        + extra
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{optional_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_archive(path, *records):
    path.write_bytes(b"".join(map(gzip.compress, records)))


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_round_trip_report_lists_every_page(request, session):
    spark = request.getfixturevalue(session)
    pages = PAGES + [
        (page_id, "https://hot.example", "hot") for page_id in range(100, 3000)
    ]
    original_ids = {"<p>same</p>": 9, "": 5, "hot": 2999}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = original_ids.get(html or "", page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    pages_df = create_frame(spark, SCHEMAS["pages"], [*pages, PAGES[-1]])
    assert collect_sorted(
        reports.warc_round_trip(spark, {"pages": pages_df})
    ) == sort_rows(expected)


def test_archives_use_one_gzip_member_per_record_and_preserve_payloads(spark, tmp_path):
    write_warc(create_frame(spark, SCHEMAS["pages"], PAGES), tmp_path / "out")
    member_count = 0
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert (
                decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
                and decompressor.eof
            )
            remaining = decompressor.unused_data
            member_count = member_count + 1
    assert member_count == 3 * len(PAGES)

    captures = resolve_revisits(
        assemble_captures(read_warc(spark, tmp_path / "out"))
    ).collect()
    captures_by_page_id = {
        row.metadata[0].fields.get("page-id"): row for row in captures
    }
    for page_id, _, html in PAGES:
        capture = captures_by_page_id[page_id and str(page_id)]
        assert (capture.original or capture.response).payload == (html or "").encode()
    assert (
        captures_by_page_id["1"].requests[0].http_head
        == "GET /one?q=1 HTTP/1.1\r\nHost: a.example"
    )


def test_joins_records_linked_in_either_direction_and_across_archives(spark, tmp_path):
    random_payload = random.Random(1).randbytes(300_000)
    write_archive(
        tmp_path / "one.warc.gz",
        record("info", "warcinfo"),
        record("q1", "request", "a1"),
        record("a2", "response", "q2", "m2"),
        record("m3", "metadata", "q3"),
        record("a3", "resource", block=random_payload),
        record("lost", "request", "gone"),
    )
    write_archive(
        tmp_path / "two.warc.gz",
        *[record("a1", "response"), record("m1b", "metadata", "a1", "a2")] * 2,
        record("m1a", "metadata", "a1", "q1"),
        record("q2", "request"),
        record("m2", "metadata"),
        record("q3", "request", "a3"),
        record("a4", "revisit", extra="WARC-Refers-To: <gone>\r\n"),
    )
    captures = sorted(
        resolve_revisits(assemble_captures(read_warc(spark, tmp_path))).collect()
    )
    capture_records = [[row.response, *row.requests, *row.metadata] for row in captures]
    record_ids = [
        "".join(rec.record_id if rec else "?" for rec in capture)
        for capture in capture_records
    ]
    assert record_ids == [
        "<a1><q1><m1a><m1b>",
        "<a2><q2><m2>",
        "<a3><q3><m3>",
        "<a4>",
        "?<lost>",
    ]
    assert (
        captures[2].response.payload == random_payload and captures[3].original is None
    )


def test_oversized_capture_is_split_across_rows(shuffling_spark, tmp_path):
    requests = [record(f"q{i}", "request", "hub") for i in range(3000)]
    metadata = [record(f"m{i}", "metadata", "q0") for i in range(3000)]
    base_records = [
        record("hub", "response"),
        record("plain", "response", "q"),
        record("q", "request"),
    ]
    write_archive(tmp_path / "crowd.warc.gz", *requests, *metadata, *base_records)
    captures = assemble_captures(read_warc(shuffling_spark, tmp_path), row_records=500)
    *split_rows, unsplit_row = sorted(captures.collect())
    assert (unsplit_row.capture_id, unsplit_row.part, len(unsplit_row.requests)) == (
        "<plain>",
        0,
        1,
    )
    assert [(row.part, bool(row.response)) for row in split_rows] == [
        (n, n == 0) for n in range(12)
    ]
    parts = [
        [rec.record_id for rec in row.requests + row.metadata] for row in split_rows
    ]
    assert max(map(len, parts)) < 600
    assert sum(map(len, parts)) == len(set().union(*parts)) == 6000


@pytest.mark.parametrize(
    "damaged",
    [
        # Intentionally corrupt records.
        record("cut", "response", block=b"x" * 100)[:-50],
        record(
            "bad",
            "response",
            block=b"x",
            extra=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n",
        ),
        record("vast", "response").replace(b"Length: 0", b"Length: %d" % 10**18),
        b"not an archive",
    ],
)
def test_corrupt_archive_is_flagged_or_raises_with_file_name(spark, tmp_path, damaged):
    write_archive(tmp_path / "broken.warc.gz", record("early", "request"), damaged)
    write_archive(tmp_path / "sound.warc.gz", record("other", "resource"))
    types = read_warc(spark, tmp_path, strict=False).select("type")
    assert collect_sorted(types) == [("damaged",), ("request",), ("resource",)]
    with pytest.raises(PythonException, match="broken.warc.gz"):
        read_warc(spark, tmp_path).collect()

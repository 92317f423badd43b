"""Test lossless WARC round trips and compatibility with third-party crawler output."""

import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from showtally.llm.warc import (
    ArchiveOptions,
    archive_pages,
    deduplicate_archives,
    read_headers,
    resolve_revisits,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import add_conflicting_columns, create_df, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics the boundary between two WARC records.
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_payloads_are_deduplicated_and_all_pages_round_trip(spark, tmp_path):
    long_text = generate_text(1, 200_000)
    rows = [
        (5, "http://a.test/x y\r\nPage-ID: 0", EMBEDDED_WARC_HEADER),
        (3, None, EMBEDDED_WARC_HEADER),
        (None, "u", EMBEDDED_WARC_HEADER),
    ]
    rows += [
        (7, "u", None),
        (8, "", ""),
        (9, "u", long_text),
        (10, "u", long_text),
        (None, "u", "alone"),
    ]
    rows += [(11, "u", "twice")] * 2
    options = ArchiveOptions(file_bytes=900)
    archive_pages(
        add_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)),
        str(tmp_path),
        options=options,
    )
    records = resolve_revisits(
        read_headers(spark, str(tmp_path), with_payload=True)
    ).collect()
    responses = {r.record_id: r for r in records if r.record_type == "response"}
    assert {r.page_id for r in responses.values()} == {3, 7, 9, None, 11} and len(
        responses
    ) == 5
    restored = Counter()
    for record in records:
        original = responses[record.refers_to_record or record.record_id]
        assert record.original.record_id == original.record_id
        assert record.payload_digest == digest(original.payload)
        restored[record.page_id, original.payload.decode()] += 1
    assert restored == Counter((page_id, html or "") for page_id, _, html in rows)
    urls = {record.page_id: record.url for record in records}
    assert (urls[5], urls[3]) == (
        "http://a.test/x%20y%0D%0APage-ID:%200",
        "about:blank",
    )


def test_small_payloads_are_not_deduplicated_and_headers_are_well_formed(
    spark, tmp_path
):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "first", "abcd"), (4, "u", "abcd")]
    archive_pages(
        create_df(spark, rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path),
        min_payload_bytes=4,
    )
    (file,) = tmp_path.glob("*.warc.gz")
    remaining = gzip.decompress(file.read_bytes())
    records = {}
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = remaining[: int(fields["Content-Length"])]
        remaining = remaining[int(fields["Content-Length"]) :]
        assert (
            version == "WARC/1.1"
            and remaining.startswith(b"\r\n\r\n")
            and len(fields) == len(lines)
        )
        assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        records[fields.get("Page-ID")], remaining = (
            fields | {"block": block},
            remaining[4:],
        )
    record_types = [records[page_id]["WARC-Type"] for page_id in (None, *"1234")]
    assert record_types == ["warcinfo", "response", "response", "response", "revisit"]
    revisit = records["4"]
    assert revisit["WARC-Refers-To"] == records["3"]["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "first"
    assert revisit["WARC-Warcinfo-ID"] == records[None]["WARC-Record-ID"]
    assert revisit["block"] + b"abcd" == records["3"]["block"]


def make_legacy_record(
    record_type: str,
    record_number: int,
    payload: bytes,
    declared_payload: bytes | None = None,
) -> bytes:
    """Build a synthetic WARC/1.0 record with nonstandard header casing and a folded header."""
    block = b"HTTP/1.0 200 OK\n\n" + payload
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-Id: <urn:test:{record_number}>",
    ]
    lines += [
        f"WARC-Date: 202{record_number}-01-01T00:00:00Z",
        "content-type: application/http;",
    ]
    lines += [f"\tmsgtype={record_type}", f"content-length: {len(block)}"]
    lines += (
        [f"WARC-Payload-Digest: sha1:{digest(declared_payload)}"]
        if declared_payload
        else []
    )
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_third_party_archives_are_deduplicated_across_files(spark, tmp_path):
    uncompressed_records = [
        ("response", 2, b"page"),
        ("request", 3, b""),
        ("revisit", 4, b"", b"page"),
    ]
    uncompressed_records.append(("revisit", 5, b"", b"lost"))
    (tmp_path / "a.warc").write_bytes(
        b"".join(make_legacy_record(*record) for record in uncompressed_records)
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_legacy_record("response", 1, b"page"))
    )
    output_dir = tmp_path / "target"
    deduplicate_archives(spark, str(tmp_path), str(output_dir))
    result = resolve_revisits(read_headers(spark, str(output_dir)))
    original_id = "<urn:test:1>"
    assert_rows_equal(
        result.select(
            "record_id", "record_type", "refers_to_record", "original.payload_bytes"
        ),
        [
            (original_id, "response", None, 4),
            ("<urn:test:2>", "revisit", original_id, 4),
            ("<urn:test:4>", "revisit", original_id, 4),
            ("<urn:test:5>", "revisit", None, None),
        ],
    )
    assert any(
        b"<urn:test:3>" in gzip.decompress(f.read_bytes())
        for f in output_dir.glob("*.gz")
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_legacy_record("response", 1, b"page")[:-6])
    with pytest.raises(PythonException, match="cut.warc is malformed"):
        read_headers(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_headers(spark, str(tmp_path))).collect() == []

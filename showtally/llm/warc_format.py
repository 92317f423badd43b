"""Parsing and serialization of individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

# Extension header that links a record to its row in the pages table.
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


@dataclass(frozen=True)
class Record:
    """A WARC record: ordered header fields and a content block. Field names are case-insensitive."""

    fields: list[tuple[str, str]]
    block: bytes

    @classmethod
    def new(
        cls, record_type: str, date: str, fields: dict[str, str | None], block: bytes
    ) -> "Record":
        """Create a record with a new unique id."""
        record_id = f"<{uuid.uuid4().urn}>"
        common_fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
        ]
        return cls(common_fields, block).changed(fields)

    def header(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {name.lower(): value for name, value in self.fields}

    def changed(
        self, fields: dict[str, str | None], block: bytes | None = None
    ) -> "Record":
        """Return a copy with the given fields and block replaced. A field set to None is removed."""
        updated_names = {name.lower() for name in fields}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        updated_fields = [field for field in fields.items() if field[1] is not None]
        return Record(
            unchanged_fields + updated_fields, self.block if block is None else block
        )

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers (empty for non-HTTP content) and the raw payload."""
        if (
            not self.header()
            .get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        header_end = _HEADER_END_PATTERN.search(self.block).end()
        return self.block[:header_end], self.block[header_end:]

    def to_gzip(self, level: int) -> bytes:
        """Serialize the record as a single gzip member, recomputing the block length and digest."""
        digest = f"sha1:{compute_digest(self.block)}"
        length = str(len(self.block))
        fields = self.changed(
            {"WARC-Block-Digest": digest, "Content-Length": length}
        ).fields
        lines = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
        return gzip.compress(
            b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines, self.block), level, mtime=0
        )


def build_response_record(
    page_id: int | None, url: str | None, payload: bytes, date: str
) -> Record:
    """Build a record for an HTTP 200 response with the given HTML payload."""
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    fields = {
        "WARC-Target-URI": _UNSAFE_URI_CHARS.sub(
            lambda m: f"%{ord(m[0]):02X}", url or "about:blank"
        ),
        PAGE_ID_HEADER: None if page_id is None else str(page_id),
        "WARC-Payload-Digest": f"sha1:{compute_digest(payload)}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    return Record.new("response", date, fields, http_headers.encode() + payload)


def build_warcinfo_record(file_name: str, date: str) -> Record:
    """Build the warcinfo record written at the start of an archive."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: showtally\r\nformat: WARC File Format 1.1\r\n"
    return Record.new("warcinfo", date, fields, block)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed archive. Raises ``ValueError`` on a malformed record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = []
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and fields:
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                fields.append((name, value.strip(" \t")))
        length = Record(fields, b"").header().get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record is cut off, or has no length")
        yield Record(fields, block)

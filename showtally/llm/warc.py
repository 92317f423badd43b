"""Deduplicated WARC archives, which store each payload once and duplicates as revisit records.

Only record headers are shuffled. They are grouped by payload digest, and every record is joined to
the original response of its group. The resulting revisits are repartitioned by archive, and each
archive is streamed through a single task that writes its deduplicated copy.

A folder's ``manifest`` table lists its archives and is written last. If there is no manifest, as
with crawler output, all ``.warc`` and ``.warc.gz`` files in the folder are read.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally import files
from showtally.llm.corpus import clean_text, read_table
from showtally.llm.groups import with_group_aggregates
from showtally.llm.tasks import (
    Batches,
    SharedFolder,
    iter_column_batches,
    iter_rows,
    map_batches,
    iter_text_chunks,
)
from showtally.llm.warc_format import (
    PAGE_ID_HEADER,
    REVISIT_PROFILE,
    Record,
    compute_digest,
    build_warcinfo_record,
    read_records,
    build_response_record,
)
from showtally.operators.frames import union_by_name
from showtally.workspace import materialize_as_parquet, make_unique_path

_MANIFEST = "manifest"
_HEADER_SCHEMA = (
    "file string, position long, record_type string, record_id string, page_id long, url string, "
    "date string, payload_digest string, payload_bytes long, refers_to_record string"
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Write options: the timestamp of new records, gzip level and file rollover size."""

    written_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    gzip_level: int = 6
    file_bytes: int = 256 << 20


def write_pages(
    pages: DataFrame, folder: str, options: ArchiveOptions | None = None
) -> None:
    """Write a response record for every row of ``page_id``, ``url`` and ``html``.

    Null html becomes an empty payload, a missing url becomes ``about:blank``, and a null id is
    omitted from the header. Spaces and control characters in a url are percent-encoded. Duplicate
    rows produce duplicate records, and empty input produces no archive.
    """
    options = options or ArchiveOptions()
    date = _format_warc_date(options)

    def build_responses(batches: Batches) -> Iterator[Record]:
        for row in iter_rows(iter_text_chunks(batches)):
            yield build_response_record(row["page_id"], row["url"], row["text"], date)

    cleaned_pages = pages.select(
        F.col("page_id").cast("long"),
        clean_text(F.col("url")).alias("url"),
        clean_text(F.col("html")).cast("binary").alias("text"),
    )
    _write_archives(cleaned_pages, build_responses, folder, options)


def read_headers(
    spark: SparkSession, folder: str, with_payload: bool = False
) -> DataFrame:
    """Return one row per response or revisit record, optionally with each response's ``payload``.

    A response's digest is computed from its payload, while a revisit's is read from its header.
    A malformed archive raises an error that includes the file name.
    """
    source_folder = SharedFolder(spark, folder)

    def iter_headers(file_name: str) -> Iterator[dict]:
        for position, record in enumerate(
            _iter_archive_records(source_folder, file_name)
        ):
            header = record.header()
            if (record_type := header.get("warc-type")) in ("response", "revisit"):
                payload = record.split_block()[1] if record_type == "response" else None
                declared_digest = (
                    header.get("warc-payload-digest", "").upper().removeprefix("SHA1:")
                )
                page_id = header.get(PAGE_ID_HEADER.lower())
                yield {
                    "file": file_name,
                    "position": position,
                    "record_type": record_type,
                    "record_id": header.get("warc-record-id"),
                    "page_id": int(page_id) if page_id else None,
                    "url": header.get("warc-target-uri"),
                    "date": header.get("warc-date"),
                    "payload_digest": (
                        declared_digest if payload is None else compute_digest(payload)
                    ),
                    "payload_bytes": None if payload is None else len(payload),
                    "refers_to_record": header.get("warc-refers-to"),
                    "payload": payload if with_payload else None,
                }

    def read_partition(batches: Batches) -> Iterator[dict]:
        for archive in iter_rows(batches):
            yield from iter_column_batches(
                iter_headers(archive["file"]), 32 if with_payload else 4096
            )

    archives = _list_archives(spark, folder)
    archives = archives.repartitionByRange(max(archives.count(), 1), "file")
    return map_batches(
        archives, read_partition, _HEADER_SCHEMA + ", payload binary" * with_payload
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Add an ``original`` column identifying the canonical response for each header's payload.

    The original is the response with the smallest page id (nulls last), with ties going to the
    earliest date. ``original`` is null for a revisit whose payload is not in any response.
    """
    sort_keys = (
        F.isnull("page_id").alias("unnumbered"),
        "page_id",
        "date",
        "url",
        "file",
        "position",
    )
    response = F.struct(*sort_keys, "record_id", "payload_bytes")
    original = F.min(F.when(F.col("record_type") == "response", response))
    return with_group_aggregates(
        materialize_as_parquet(headers),
        "payload_digest",
        ["file", "position"],
        original=original,
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 0,
    options: ArchiveOptions | None = None,
) -> None:
    """Copy archives, replacing each duplicate response with a revisit of its original.

    Payloads smaller than ``min_payload_bytes`` are not deduplicated. Existing revisits are updated
    to refer to the original, or left unchanged if there is none. Record ids are preserved so that
    references stay valid; lengths, block digests and each archive's warcinfo record are regenerated.
    """
    original_columns = ("original.record_id", "original.url", "original.date")
    revisits = (
        resolve_revisits(read_headers(spark, source))
        .filter("file != original.file OR position != original.position")
        .filter(
            (F.col("record_type") == "revisit")
            | (F.col("payload_bytes") >= min_payload_bytes)
        )
        .select("file", "position", "payload_digest", *original_columns)
    )
    source_folder = SharedFolder(spark, source)

    def rewrite_records(batches: Batches) -> Iterator[Record]:
        for file_name, rows in groupby(iter_rows(batches), itemgetter("file")):
            revisit_rows = (row for row in rows if row["position"] is not None)
            next_revisit = next(revisit_rows, None)
            for position, record in enumerate(
                _iter_archive_records(source_folder, file_name)
            ):
                if next_revisit and next_revisit["position"] == position:
                    yield _to_revisit_record(record, next_revisit)
                    next_revisit = next(revisit_rows, None)
                elif record.header().get("warc-type") != "warcinfo":
                    yield record

    archives = _list_archives(spark, source)
    # Use twice as many partitions as archives so that few tasks get more than one archive.
    rewrite_plan = union_by_name(archives, revisits).repartition(
        2 * archives.count() + 1, "file"
    )
    rewrite_plan = rewrite_plan.sortWithinPartitions("file", "position")
    _write_archives(rewrite_plan, rewrite_records, target, options or ArchiveOptions())


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    options: ArchiveOptions | None = None,
) -> None:
    """Write pages to staging archives, then deduplicate those into ``folder``."""
    spark = pages.sparkSession
    options = options or ArchiveOptions()
    staging_path = make_unique_path(spark, "captures")
    write_pages(pages, staging_path, replace(options, gzip_level=1))
    deduplicate_archives(spark, staging_path, folder, min_payload_bytes, options)


def _to_revisit_record(record: Record, original: dict) -> Record:
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{original['payload_digest']}",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return record.changed(fields, record.split_block()[0])


def _format_warc_date(options: ArchiveOptions) -> str:
    return options.written_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names of a folder's archives in a ``file`` column."""
    if files.exists(spark, f"{folder}/{_MANIFEST}"):
        return spark.read.parquet(files.literal_path(f"{folder}/{_MANIFEST}"))
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    names = [entry.name for entry in files.list_folder(spark, folder)]
    names = pa.array(
        [name for name in names if name.endswith((".warc", ".warc.gz"))], pa.string()
    )
    return spark.createDataFrame(pa.table({"file": names}))


def _iter_archive_records(folder: SharedFolder, file_name: str) -> Iterator[Record]:
    with folder.open(file_name) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file_name.endswith(".gz")
            else file
        )
        try:
            yield from read_records(io.BufferedReader(stream, 1 << 20))
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{file_name} is malformed: {error}") from error


def _write_archives(
    df: DataFrame,
    build_records: Callable[[Batches], Iterable[Record]],
    folder: str,
    options: ArchiveOptions,
) -> None:
    """Write the records built from each partition to archives, then write the manifest."""
    target_folder = SharedFolder.make(df.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[dict]:
        records = iter(build_records(batches))
        for file_index, first_record in enumerate(records):
            file_name = target_folder.attempt_name(file_index, ".warc.gz")
            warcinfo = build_warcinfo_record(file_name, _format_warc_date(options))
            warcinfo_ref = {"WARC-Warcinfo-ID": warcinfo.header()["warc-record-id"]}
            with target_folder.create(file_name) as file:
                bytes_written = file.write(warcinfo.to_gzip(options.gzip_level))
                for record in chain([first_record], records):
                    bytes_written += file.write(
                        record.changed(warcinfo_ref).to_gzip(options.gzip_level)
                    )
                    if bytes_written >= options.file_bytes:
                        break
            yield {"file": [file_name]}

    map_batches(df, write_partition, "file string").write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def query_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back each record's metadata."""
    folder = make_unique_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return resolve_revisits(read_headers(spark, folder)).select(
        "page_id",
        "original.payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )

"""Helpers for building small input tables and log files. All test data is synthetic."""

import gzip
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from showtally.sources.schemas import ALL_TABLES, Table

LAUNCH_REQUEST = "POST /v1/passport/reg_device HTTP/1.1"
LOGIN_REQUEST = "POST /v1/passport/login HTTP/1.1"
SIGN_UP_REQUEST = "POST /v1/passport/reg_user HTTP/1.1"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def at(text: str) -> datetime:
    """Parse a string such as ``03-02 10:00`` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_account_key(suffix: object) -> str:
    """Build an account key by left-padding the suffix to 36 characters."""
    return str(suffix).rjust(36, "a")


def token(device_id: object, account: object = "") -> str:
    """Build an auth token from an account key and a device ID."""
    return f"{make_account_key(account)}-{device_id}"


def make_log_line(
    time: datetime,
    request: str,
    token: str = "-",
    status: str = "200",
    address: str = "192.0.2.1",
) -> str:
    """Build a well-formed access log line."""
    timestamp = time.strftime("%d/%b/%Y:%H:%M:%S")
    return f'{address} - {token} [{timestamp} +0800] "{request}" {status} 57 "-" "app 1" "-"'


def write_rows(path: Path, table: Table, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all input tables to a directory. Omitted tables are written empty."""
    for table in ALL_TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[tuple]]:
    """Read the rows of all input tables in a directory, keyed by table name."""
    arrow_tables = {
        table.name: pq.read_table(f"{data_dir}/{table.name}.parquet")
        for table in ALL_TABLES
    }
    return {
        name: [tuple(r.values()) for r in rows.to_pylist()]
        for name, rows in arrow_tables.items()
    }


def write_log_files(log_dir: Path, lines: list[tuple[str, str]]) -> str:
    """Write ``(file_name, line)`` pairs to log files, compressing those that end in ``.gz``."""
    contents = defaultdict(bytes)
    for file_name, line in lines:
        contents[file_name] += f"{line}\n".encode()
    log_dir.mkdir(parents=True, exist_ok=True)
    for file_name, content in contents.items():
        (log_dir / file_name).write_bytes(
            gzip.compress(content) if file_name.endswith(".gz") else content
        )
    return str(log_dir)

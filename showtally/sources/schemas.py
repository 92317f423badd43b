"""Schema definitions and validation for the input tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from showtally.operators.frames import parse_column_types

# The partition column that the extract job adds to a table's replica.
EXTRACT_DAY_COLUMN = "day"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has a different type."""


def require_columns(
    table_name: str, schema: str, actual_columns: Collection[str]
) -> None:
    """Raise ``SchemaMismatchError`` if any schema column is missing from ``actual_columns``."""
    if missing := [
        name for name in parse_column_types(schema) if name not in actual_columns
    ]:
        raise SchemaMismatchError(f"{table_name} has no column {', '.join(missing)}")


@dataclass(frozen=True)
class Table:
    """An input table definition. ``time_column`` determines which day a row belongs to."""

    name: str
    schema: str
    time_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to type, in schema order."""
        return parse_column_types(self.schema)

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in self.types.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


ACCESS_LOG = Table("access_log", "file_name string, line string")
SHOWS = Table(
    "live_histories",
    "rid bigint, start_time timestamp_ntz, close_time timestamp_ntz, type string",
    "start_time",
)
GAMES = Table(
    "game_bonus_stats",
    "room_id bigint, game_id int, game_start timestamp_ntz, game_end timestamp_ntz",
    "game_start",
)
GIFTS = Table(
    "income_log",
    "uuid string, compere_id bigint, send_time timestamp_ntz, money_type string,"
    " t_price decimal(18,2)",
    "send_time",
)
PAYMENTS = Table(
    "payment_history",
    "uuid string, money decimal(18,2), complete_time timestamp_ntz",
    "complete_time",
)
USERS = Table("users", "uuid string, created bigint, active_device bigint", "created")
DEVICES = Table("device", "did bigint, device_info string")
RUNS = Table(
    "report_runs",
    "run_id bigint, run_time timestamp_ntz, processing_time timestamp_ntz, argument string",
    "run_time",
)

DATED_TABLES = (SHOWS, GAMES, GIFTS, PAYMENTS)
OPERATIONAL_TABLES = (*DATED_TABLES, USERS, DEVICES)
ALL_TABLES = (ACCESS_LOG, *OPERATIONAL_TABLES, RUNS)

"""Output tables of the report jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from showtally.functions.money import MONEY_TYPE
from showtally.metrics.auth import IDENTITY_COUNTS_SCHEMA
from showtally.operators.frames import parse_column_types
from showtally.plans.columns import (
    SNAPSHOT_SCHEMA,
    STORED_HISTORY_SCHEMA,
    STORED_REPORT_SCHEMA,
)
from showtally.sinks.database import DatabaseTable
from showtally.sinks.mapped import MappedTable
from showtally.sinks.parquet import (
    AppendOnlyTable,
    DayPartitionedTable,
    PartitionedTable,
)
from showtally.sources.database import Database
from showtally.sources.schemas import SchemaMismatchError
from showtally.workspace import make_unique_path

REPORT_TABLE = "daily_statistics"
HISTORY_TABLE = "history_statistics"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under one folder. If ``database`` is set, both reports are stored there.

    ``report_names`` maps report columns to their names in the stored table, where those differ.
    """

    spark: SparkSession
    folder: str
    database: Database | None = None
    report_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def report(self) -> MappedTable:
        """The daily report, holding the latest metric values for each day."""
        column_types = parse_column_types(STORED_REPORT_SCHEMA)
        if unknown_columns := self.report_names.keys() - column_types.keys():
            raise SchemaMismatchError(
                f"the report has no column {', '.join(sorted(unknown_columns))}"
            )
        stored_names = {
            name: self.report_names.get(name, name) for name in column_types
        }
        schema = ", ".join(
            f"{stored_names[name]} {dtype}" for name, dtype in column_types.items()
        )
        if self.database:
            table = DatabaseTable(
                self.spark, self.database, REPORT_TABLE, schema, stored_names["id"]
            )
        else:
            path = f"{self.folder}/{REPORT_TABLE}"
            table = DayPartitionedTable(
                self.spark, path, schema, (stored_names["processing_date"],)
            )
        return MappedTable(table, STORED_REPORT_SCHEMA)

    @property
    def defined_metrics(self) -> PartitionedTable:
        """Daily values of the custom metrics defined in a settings file."""
        schema = f"day date, metric string, metric_value {MONEY_TYPE}"
        return PartitionedTable(
            self.spark, f"{self.folder}/defined_metrics", schema, ("metric",)
        )

    @property
    def history(self) -> AppendOnlyTable | DatabaseTable:
        """The history report, separate from the daily one because its metric definitions differ."""
        if self.database:
            return DatabaseTable(
                self.spark, self.database, HISTORY_TABLE, STORED_HISTORY_SCHEMA
            )
        return AppendOnlyTable(
            self.spark, f"{self.folder}/{HISTORY_TABLE}", STORED_HISTORY_SCHEMA
        )

    @property
    def run_log(self) -> AppendOnlyTable:
        """The output of every daily run, including values that later runs overwrote."""
        return AppendOnlyTable(
            self.spark, f"{self.folder}/run_log", STORED_REPORT_SCHEMA
        )

    @property
    def snapshots(self) -> AppendOnlyTable:
        """Metric snapshots of past runs, rebuilt from the sources."""
        path = f"{self.folder}/metric_snapshots"
        return AppendOnlyTable(self.spark, path, SNAPSHOT_SCHEMA, "run_id")

    @property
    def identity_counts(self) -> DayPartitionedTable:
        """Daily login and active-user counts."""
        return DayPartitionedTable(
            self.spark, f"{self.folder}/identity_counts", IDENTITY_COUNTS_SCHEMA
        )

    @property
    def closed_days(self) -> DayPartitionedTable:
        """Daily login and active-user counts as published at day close, never restated."""
        return DayPartitionedTable(
            self.spark, f"{self.folder}/closed_days", IDENTITY_COUNTS_SCHEMA
        )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an isolated warehouse for one run, under the shared folder."""
    return Warehouse(spark, make_unique_path(spark, "warehouse"))

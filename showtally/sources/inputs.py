"""A single interface to all input tables, independent of the storage backend."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from os.path import commonprefix
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.files import file_stream_reader
from showtally.functions.columns import prevent_inlining
from showtally.functions.devices import parse_device_attributes
from showtally.functions.times import from_epoch
from showtally.functions.tokens import is_device_identity
from showtally.operators.series import on_days
from showtally.settings import LAUNCH, Settings
from showtally.sinks.table_copy import TableReplica
from showtally.sources import access_log, schemas
from showtally.sources.database import Database
from showtally.sources.schemas import Table
from showtally.sources.stored_times import to_local_time, filter_date_range


@dataclass(frozen=True)
class Sources:
    """The input tables, and the derived views that depend on the session's settings.

    Tables are opened lazily, so a job requires only the tables it reads. ``fetch`` receives the
    optional first and last day as a pushdown hint, and may return rows outside that range.
    """

    spark: SparkSession
    fetch: Callable[[Table, date | None, date | None], DataFrame]
    settings: Settings
    request_table: DataFrame | None = None

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str, as_stored: bool = False) -> Self:
        """Create sources backed by tables stored as ``folder/NAME.parquet``.

        The declared schemas are applied unless ``as_stored`` is set, which uses the file schemas.
        """

        def fetch(table: Table, *_: date | None) -> DataFrame:
            reader = spark.read if as_stored else spark.read.schema(table.schema)
            return reader.parquet(f"{folder}/{table.name}.parquet")

        return cls(spark, fetch, Settings.from_session(spark))

    @classmethod
    def extract(cls, spark: SparkSession, folder: str) -> Self:
        """Create sources backed by the day-partitioned replicas written by the extract job."""

        def fetch(table: Table, *_: date | None) -> DataFrame:
            return TableReplica(spark, folder, table).read()

        return cls(spark, fetch, Settings.from_session(spark))

    @classmethod
    def database(cls, spark: SparkSession, database: Database) -> Self:
        """Create sources backed by a relational database."""
        settings = Settings.from_session(spark)
        return cls(
            spark,
            lambda table, *days: database.read(spark, table, settings, *days),
            settings,
        )

    def read(
        self, table: Table, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read a table in the business time zone, pushing the date range down to the source."""
        df = self.fetch(table, first, last)
        if first or last:
            df = filter_date_range(
                df, table.time_column, first, last, self.settings.zone
            )
        return to_local_time(df, self.settings.zone)

    def on_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the shows, games, gifts or payments for the given days."""
        df = self.read(table, min(days, default=None), max(days, default=None))
        return on_days(df, table.time_column, days)

    def with_tables(self, overrides: Mapping[Table, DataFrame]) -> Self:
        """Return a copy with the given tables overridden."""

        def fetch(table: Table, *days: date | None) -> DataFrame:
            return overrides[table] if table in overrides else self.fetch(table, *days)

        return replace(self, fetch=fetch)

    def with_log(self, lines: DataFrame) -> Self:
        """Return a copy that uses ``lines`` as the access log."""
        return replace(
            self.with_tables({schemas.ACCESS_LOG: lines}), request_table=None
        )

    def with_requests(self, requests: DataFrame) -> Self:
        """Return a copy that uses the ingest job's request table instead of parsing the log."""
        return replace(self, request_table=requests)

    def with_streams(self, input_dir: str, tables: Iterable[Table]) -> Self:
        """Return a copy that streams the given tables from Parquet files in ``input_dir/NAME``."""

        def read_stream(table: Table) -> DataFrame:
            return (
                file_stream_reader(self.spark)
                .schema(table.schema)
                .parquet(f"{input_dir}/{table.name}")
            )

        return self.with_tables({table: read_stream(table) for table in tables})

    @property
    def shows(self) -> DataFrame:
        """One row per show."""
        return self.read(schemas.SHOWS)

    @property
    def games(self) -> DataFrame:
        """One row per game played in a room."""
        return self.read(schemas.GAMES)

    @property
    def gifts(self) -> DataFrame:
        """One row per gift."""
        return self.read(schemas.GIFTS)

    @property
    def payments(self) -> DataFrame:
        """One row per payment."""
        return self.read(schemas.PAYMENTS)

    @property
    def runs(self) -> DataFrame:
        """One row per run of the report job."""
        return self.read(schemas.RUNS)

    @property
    def accounts(self) -> DataFrame:
        """One row per account, with ``created_time`` in the business time zone."""
        return self._accounts(self.read(schemas.USERS))

    def accounts_created_on(self, days: Collection[date]) -> DataFrame:
        """Return the accounts created on any of the given days."""
        users = self.read(schemas.USERS, min(days), max(days))
        return on_days(self._accounts(users), "created_time", days)

    def _accounts(self, users: DataFrame) -> DataFrame:
        return users.withColumn(
            "created_time", from_epoch("created", self.settings.zone)
        )

    @property
    def devices(self) -> DataFrame:
        """One row per device registration. ``is_robot`` is null when ``app_id`` is null."""
        device_info = prevent_inlining(parse_device_attributes("device_info")).alias(
            "info"
        )
        app_id = F.col("info.app_id")
        is_robot = F.when(app_id.isNotNull(), app_id.isin(*self.settings.robot_app_ids))
        parsed_df = self.read(schemas.DEVICES).select("did", device_info)
        return parsed_df.select("did", "info.*", is_robot.alias("is_robot"))

    @property
    def log_lines(self) -> DataFrame:
        """The lines of every file in the log folder."""
        return self.read(schemas.ACCESS_LOG)

    @property
    def access_log_lines(self) -> DataFrame:
        """The lines of the files whose name starts with the log's base name."""
        return self.log_lines.filter(
            F.col("file_name").startswith(self.settings.log_base_name)
        )

    @property
    def requests(self) -> DataFrame:
        """One row per parseable log line, with its fields and its ``action``, if any."""
        requests = self.request_table
        if requests is None:
            requests = access_log.requests(self.log_lines)
        return requests.withColumn(
            "action", access_log.classify_action(self.settings.endpoints)
        )

    def requests_to(
        self, prefix: str, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the requests that start with ``prefix``, optionally limited to the given days.

        Lines that do not contain the prefix are filtered out before parsing.
        """
        requests = self.request_table
        if requests is None:
            lines = self.log_lines.filter(F.col("line").contains(prefix))
            requests = access_log.requests(
                access_log.prefilter_lines_by_day(lines, days)
            )
        requests = requests.filter(F.col("request").startswith(prefix))
        return requests if days is None else on_days(requests, "ts", days)

    def auth_events(
        self, *actions: str, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the successful requests classified as one of the given actions."""
        endpoints = {action: self.settings.endpoints[action] for action in actions}
        return (
            self.requests_to(commonprefix(list(endpoints.values())), days)
            .withColumn("action", access_log.classify_action(endpoints))
            .filter(F.col("action").isNotNull())
            .select("file_name", "ts", "day", "action", "token", "identity")
        )

    @property
    def launches(self) -> DataFrame:
        """App launches with a device identity. These events define an active user."""
        return self.auth_events(LAUNCH).filter(is_device_identity())

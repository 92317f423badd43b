"""Extract the operational tables to day-partitioned Parquet, so reports can prune partitions.

Use ``Sources.extract`` to read the replicas.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE, total
from showtally.functions.times import from_epoch
from showtally.operators.frames import union_by_name
from showtally.session import map_concurrently
from showtally.sinks.table_copy import TableReplica
from showtally.sources.inputs import Sources
from showtally.sources.schemas import (
    EXTRACT_DAY_COLUMN,
    GIFTS,
    OPERATIONAL_TABLES,
    PAYMENTS,
    USERS,
    Table,
)
from showtally.workspace import make_unique_path

TIMESTAMPED_TABLES = tuple(table for table in OPERATIONAL_TABLES if table.time_column)

_AMOUNT_COLUMNS = {GIFTS: "t_price", PAYMENTS: "money"}


def event_time(table: Table, zone: str) -> Column:
    """Return the local timestamp that determines a row's day partition."""
    return (
        from_epoch(table.time_column, zone)
        if table == USERS
        else F.col(table.time_column)
    )


def _read_with_day(sources: Sources, table: Table, *days: date) -> DataFrame:
    """Read a table, validate its schema, and add the day column if the table is timestamped."""
    df = sources.read(table, *days)
    table.check(df)
    df = df.select(*table.types)
    if table.time_column:
        return df.withColumn(
            EXTRACT_DAY_COLUMN, F.to_date(event_time(table, sources.settings.zone))
        )
    return df


def extract_tables(
    sources: Sources, extract_dir: str, tables: Sequence[Table] = OPERATIONAL_TABLES
) -> None:
    """Publish a new replica of each table. Nothing is written unless all match their schemas."""
    spark = sources.spark
    dfs = {table: _read_with_day(sources, table) for table in tables}
    map_concurrently(
        spark,
        lambda table: TableReplica(spark, extract_dir, table).replace(dfs[table]),
        tables,
    )


def refresh_days(
    sources: Sources, extract_dir: str, first_day: date, last_day: date
) -> None:
    """Overwrite a date range in the replicas, reading only that range from the source.

    Rows with a null timestamp and the devices table have no day, so only a full extract updates them.
    """
    dfs = {
        table: _read_with_day(sources, table, first_day, last_day)
        for table in TIMESTAMPED_TABLES
    }

    def refresh_table(table: Table) -> None:
        TableReplica(sources.spark, extract_dir, table).replace_days(
            dfs[table], first_day, last_day
        )

    map_concurrently(sources.spark, refresh_table, TIMESTAMPED_TABLES)


def control_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute row counts and total amounts per table and day from the replicas."""
    replicas = Sources.extract(spark, extract_dir)

    def compute_totals(table: Table) -> DataFrame:
        amount = (
            total(_AMOUNT_COLUMNS[table]) if table in _AMOUNT_COLUMNS else F.lit(None)
        )
        return (
            replicas.read(table)
            .groupBy(F.lit(table.name).alias("table_name"), EXTRACT_DAY_COLUMN)
            .agg(
                F.count("*").alias("row_count"), amount.cast(MONEY_TYPE).alias("amount")
            )
        )

    return union_by_name(*map(compute_totals, OPERATIONAL_TABLES))


def query_source_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for a day-partitioned extract of the six operational tables."""
    extract_dir = make_unique_path(spark, "extract")
    extract_tables(Sources.parquet(spark, data_dir, as_stored=True), extract_dir)
    return control_totals(spark, extract_dir)

"""Tests for JDBC sources and sinks, using the in-memory Derby database bundled with Spark."""

import uuid
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType, TimestampType

from showtally import Settings, Sources
from showtally.jobs.daily import upsert_report_days
from showtally.jobs.history import backfill_history
from showtally.jobs.takeover import take_over
from showtally.jobs.warehouse import HISTORY_TABLE, REPORT_TABLE, Warehouse
from showtally.operators.frames import literal_frame
from showtally.plans.columns import STORED_HISTORY_SCHEMA, STORED_REPORT_SCHEMA
from showtally.plans.daily import build_daily_report
from showtally.sinks.database import DatabaseTable
from showtally.sources.database import (
    Database,
    get_day_bounds,
    compute_split_points,
    build_partition_predicates,
)
from showtally.sources.schemas import OPERATIONAL_TABLES, SHOWS, SchemaMismatchError
from tests.comparison import assert_rows_equal
from tests.tables import at
from tests.worked_example import (
    EXPECTED_DAILY_VALUES,
    DAY,
    DAY_ID,
    EXPECTED_HISTORY_ROWS,
    TABLES,
)


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3)


@pytest.fixture
def create(spark, database):
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)

    def create_table(name: str, schema: str) -> None:
        columns = schema.replace("string", "clob").replace("timestamp_ntz", "timestamp")
        connection.createStatement().execute(f"CREATE TABLE {name} ({columns})")

    yield create_table
    connection.close()


def test_tables_are_read_in_parallel_range_partitions(
    spark, sources_of, database, create
):
    file_sources = sources_of(
        **TABLES | {"live_histories": [*TABLES["live_histories"], (7, *[None] * 3)]}
    )
    for table in OPERATIONAL_TABLES:
        create(table.name, table.schema.replace("rid bigint", "rid int"))
        file_sources.read(table).write.jdbc(database.url, table.name, "append")
    sources = Sources.database(spark, database).with_log(file_sources.log_lines)
    for table in OPERATIONAL_TABLES:
        table.check(sources.read(table))
        assert_rows_equal(sources.read(table), file_sources.read(table).collect())
    assert sources.shows.rdd.getNumPartitions() == 3
    partition_counts = (
        sources.read(SHOWS, DAY, DAY).groupBy(F.spark_partition_id()).count()
    )
    assert_rows_equal(partition_counts, [(1, 4), (2, 1)])
    assert_rows_equal(
        build_daily_report(sources, [DAY]),
        [(DAY_ID, DAY, *EXPECTED_DAILY_VALUES.values())],
    )


def test_reports_are_merged_into_database_tables(
    spark, sources_of, database, create, tmp_path
):
    create(REPORT_TABLE, f"{STORED_REPORT_SCHEMA}, PRIMARY KEY (id)")
    create(HISTORY_TABLE, f"{STORED_HISTORY_SCHEMA}, PRIMARY KEY (id)")
    sources = sources_of(**TABLES)
    warehouse = Warehouse(spark, str(tmp_path), database)
    previous_day = date(2024, 3, 1)
    upsert_report_days(sources_of(), warehouse, [previous_day, DAY], at("03-03"))
    upsert_report_days(sources, warehouse, [DAY], at("03-04"))
    assert_rows_equal(
        warehouse.report.read().drop("id"),
        [
            (at("03-03"), previous_day, *[0] * 18),
            (at("03-04"), DAY, *EXPECTED_DAILY_VALUES.values()),
        ],
    )
    for run_time in (at("03-05"), at("03-06")):
        backfill_history(sources, warehouse, run_time)
    assert_rows_equal(
        warehouse.history.read().drop("id"),
        [(at("03-05"), *row) for row in EXPECTED_HISTORY_ROWS],
    )


def test_constraint_violation_aborts_entire_merge(spark, database, create):
    schema = "id bigint, amount bigint"
    create("amounts", f"{schema} CHECK (amount > 0)")
    table = DatabaseTable(spark, database, "amounts", schema)
    with pytest.raises(Exception, match="check constraint"):
        table.insert_new(literal_frame(spark, [(1, 5), (2, -5)], schema))
    assert_rows_equal(table.read(), [])


@pytest.mark.parametrize(
    ("kind", "bounds"),
    [
        (
            TimestampType(),
            [f"'2024-03-{h}:00:00+08:00'" for h in ("02 00", "02 12", "03 00")],
        ),
        (
            TimestampNTZType(),
            [f"'2024-03-{h}:00:00'" for h in ("02 00", "02 12", "03 00")],
        ),
        (LongType(), [DAY_ID, DAY_ID + 43200, DAY_ID + 86400]),
    ],
)
def test_partition_predicates_match_column_type(kind, bounds):
    start, end = get_day_bounds(kind, DAY, DAY, Settings())
    predicates = build_partition_predicates(
        "t", start, end, compute_split_points(start, end, 2)
    )
    assert predicates == [
        f"t >= {low} AND t < {high}" for low, high in pairwise(bounds)
    ]


def test_take_over_maps_columns_of_existing_table(
    spark, sources_of, database, create, tmp_path
):
    create(
        REPORT_TABLE,
        f"note int, {STORED_REPORT_SCHEMA.replace('user_logined', 'logins')}",
    )
    existing_rows = [(7, DAY_ID, DAY, 99)]
    schema = "note int, id bigint, processing_date date, qna bigint"
    literal_frame(spark, existing_rows, schema).write.jdbc(
        database.url, REPORT_TABLE, "append"
    )
    sources = sources_of(**TABLES)
    days = [date(2024, 3, 3)]
    with pytest.raises(SchemaMismatchError, match="no column user_logined"):
        take_over(sources, Warehouse(spark, str(tmp_path), database), days, at("03-05"))
    warehouse = Warehouse(spark, str(tmp_path), database, {"user_logined": "logins"})
    take_over(sources, warehouse, days, at("03-05"))
    stored_df = database.load(spark, REPORT_TABLE).select(
        "processing_date", "note", "logins", "qna"
    )
    assert_rows_equal(stored_df, [(DAY, 7, 2, 99), (days[0], None, 0, 0)])

"""Test sink table contents after reruns and failed writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from showtally.operators.frames import literal_frame
from showtally.sinks.keyed import DELETED_COLUMN, KeyedTable
from showtally.sinks.parquet import AppendOnlyTable, DayPartitionedTable, VersionedTable
from tests.comparison import assert_rows_equal

SCHEMA = "day date, value bigint"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


@pytest.fixture
def rows(spark):
    return lambda *values: literal_frame(spark, values, SCHEMA)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last partition raises an error, simulating a partial write."""
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("stopped"))
    day = F.date_add(F.lit(MONDAY), F.col("id").cast("int"))
    return spark.range(4, numPartitions=4).select(
        day.alias("day"), value.alias("value")
    )


def test_upsert_overwrites_only_matching_partitions(spark, tmp_path, rows):
    table = DayPartitionedTable(spark, str(tmp_path / "table"), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.upsert(rows((MONDAY, 1), (TUESDAY, 2)))
    table.upsert(rows((TUESDAY, 3), (WEDNESDAY, 4)))
    table.upsert(rows())
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 3), (WEDNESDAY, 4)])
    assert_rows_equal(table.read(only=[TUESDAY, date(2000, 1, 1)]), [(TUESDAY, 3)])


def test_insert_new_skips_existing_keys(spark, tmp_path, rows):
    table = AppendOnlyTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    table.insert_new(rows((MONDAY, 1)))
    table.insert_new(rows((MONDAY, 2), (TUESDAY, 3)).select("value", "day"))
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 3)])


@pytest.mark.parametrize(
    ("kind", "arguments", "method"),
    [
        (DayPartitionedTable, [SCHEMA], "upsert"),
        (AppendOnlyTable, [SCHEMA, "day"], "insert_new"),
        (VersionedTable, [], "publish"),
    ],
)
def test_failed_write_leaves_table_unchanged(
    spark, tmp_path, rows, failing_rows, kind, arguments, method
):
    table = kind(spark, str(tmp_path / "table"), *arguments)
    write = getattr(table, method)
    write(rows((MONDAY, 9)))
    with pytest.raises(Exception, match="stopped"):
        write(failing_rows)
    assert_rows_equal(table.read(), [(MONDAY, 9)])
    write(rows((MONDAY, 9), (TUESDAY, 1)))
    assert_rows_equal(table.read(), [(MONDAY, 9), (TUESDAY, 1)])


def test_uncommitted_version_is_ignored(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(rows((MONDAY, 1)), label="load 1/2")
    (tmp_path / "v000002-unfinished").mkdir()
    assert table.labels() == ["load 1/2"]
    assert_rows_equal(table.read(), [(MONDAY, 1)])


def test_keyed_table_handles_updates_deletes_replays_and_compaction(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("day",), compact_every=3)
    table.upsert(rows((MONDAY, 1), (TUESDAY, 2)), 0)
    table.upsert(rows((MONDAY, 3)), 1)
    table.upsert(rows((TUESDAY, 2)).withColumn(DELETED_COLUMN, F.lit(True)), 2)
    for _ in range(2):
        table.upsert(rows((WEDNESDAY, 4)), 3)
    assert_rows_equal(table.read(before=2), [(MONDAY, 3), (TUESDAY, 2)])
    assert_rows_equal(table.read(), [(MONDAY, 3), (WEDNESDAY, 4)])
    assert all("batch=3" in path for path in table.read().inputFiles())
    assert_rows_equal(table.changed_in(3), [(WEDNESDAY, 4)])
    table.accumulate(
        rows((MONDAY, 5), (WEDNESDAY, 2), (WEDNESDAY, 1)), {"value": F.min}, 4
    )
    assert_rows_equal(table.changed_in(4), [(WEDNESDAY, 1)])


def test_batch_reads_only_matching_bucket(spark, tmp_path):
    schema = "name bigint, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ("name",), buckets=8)
    table.upsert(
        literal_frame(spark, [(name, 1) for name in [None, *range(40)]], schema), 0
    )
    target_bucket = (
        spark.read.parquet(str(tmp_path)).filter("name IS NULL").first().bucket
    )
    # Corrupt all other buckets so that the batch fails if it opens any of them.
    for file in tmp_path.glob(f"batch=0/bucket=[!{target_bucket}]/*.parquet"):
        file.write_text("not parquet")
    table.accumulate(literal_frame(spark, [(None, 5)], schema), {"value": F.sum}, 1)
    assert_rows_equal(table.changed_in(1), [(None, 6)])

"""Tests for reading and restoring log folders."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from showtally.analytics.traffic.log_files import (
    _count_lines_per_batch,
    log_file_summary,
)
from showtally.sources import log_folder
from showtally.sources.log_folder import (
    LogFolder,
    files_for_day,
    files_for_day_column,
    restore_log_folder,
)
from showtally.streaming.runner import StreamRunner
from tests.comparison import assert_rows_equal
from tests.tables import LAUNCH_REQUEST, at, make_log_line, write_log_files

DAY = date(2024, 2, 29)
OWN = "access.log-20240229.gz"
NEXT = "access.log-20240301.gz"
LIVE = "access.log"
LINES = [
    (OWN, "a"),
    (OWN, "a"),
    (OWN, ""),
    (LIVE, ' "访客 '),
    ("access.log [1]+%41", "c\rd"),
]


@pytest.mark.parametrize(
    ("present", "chosen"),
    [([OWN, NEXT], [OWN, NEXT]), ([OWN], [OWN, LIVE]), ([NEXT], [LIVE]), ([], [LIVE])],
)
def test_files_for_day(spark, present, chosen):
    assert files_for_day(LIVE, DAY, present) == chosen
    column = files_for_day_column(LIVE, F.lit(DAY), present)
    assert spark.range(1).select(column).first()[0] == chosen


def test_reads_only_top_level_access_logs(spark, tmp_path):
    write_log_files(tmp_path / "access.log.d", [(LIVE, "nested")])
    folder = write_log_files(tmp_path, [*LINES, ("upload-access.log", "other")])
    assert_rows_equal(LogFolder(spark, folder).read_all(), LINES)


def test_read_day_skips_unrelated_files(spark, tmp_path):
    folder = LogFolder(spark, write_log_files(tmp_path, [(OWN, "a")]))
    # Simulate a corrupt archive so that the read fails if it is opened.
    (tmp_path / "access.log-20240101.gz").write_text("not gzip")
    assert_rows_equal(folder.read_day(DAY), [(OWN, "a")])
    assert_rows_equal(folder.read_day(date(2024, 5, 5)), [])


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LogFolder(spark, str(tmp_path / "missing")).read_day(DAY)


def test_large_archive_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_folder, "_GZIP_BYTES_PER_TASK", 200)
    lines = [(OWN, str(number)) for number in range(600)] + [(LIVE, "b")]
    lines_df = LogFolder(spark, write_log_files(tmp_path, lines)).read_all()
    assert_rows_equal(lines_df, lines)
    file_partitions = (
        lines_df.select("file_name", F.spark_partition_id()).distinct().collect()
    )
    assert sum(name == OWN for name, _ in file_partitions) > 2


@pytest.mark.parametrize("bytes_per_task", [200, 10**6])
def test_decompression_stage_does_not_buffer_rows(
    spark, tmp_path, monkeypatch, set_option, bytes_per_task
):
    monkeypatch.setattr(log_folder, "_GZIP_BYTES_PER_TASK", bytes_per_task)
    set_option("spark.sql.shuffle.partitions", 1000)
    folder = LogFolder(
        spark, write_log_files(tmp_path, [(OWN, str(n)) for n in range(600)])
    )
    plan = (
        log_file_summary(folder.read_all())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    scan_stage = plan.rpartition("Exchange")[2]
    assert not re.search("Aggregate|Sort|RoundRobin", scan_stage)
    assert int(re.search(r", (\d+)\), ", scan_stage)[1]) <= 200


def test_summary_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_folder, "_HELD_BYTES_PER_TASK", 100)
    lines = [(LIVE, "a")] * 600 + [(LIVE, ""), (OWN, "a"), (OWN, "A"), (OWN, "A")]
    folder = LogFolder(spark, write_log_files(tmp_path, lines))
    assert folder.tasks_to_hold() > 12
    assert_rows_equal(
        log_file_summary(folder.read_all(), folder.tasks_to_hold()),
        [(LIVE, 601, 0, None, None, 2, 600), (OWN, 3, 0, None, None, 2, 1)],
    )


def test_summary_shuffles_lines_once(spark, tmp_path):
    folder = LogFolder(spark, write_log_files(tmp_path, LINES))
    plan = (
        log_file_summary(folder.read_all())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\bline#", plan)) == 1


def test_duplicate_lines_are_preaggregated_per_batch(spark, tmp_path, set_option):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    folder = LogFolder(spark, write_log_files(tmp_path, [(OWN, "a"), (OWN, "")] * 150))
    assert_rows_equal(
        _count_lines_per_batch(folder.read_all()), [(OWN, "a", 50), (OWN, "", 50)] * 3
    )


def test_summary_distinguishes_invalid_utf8_bytes(spark, tmp_path):
    # Simulate corrupt lines that are not valid UTF-8.
    (tmp_path / LIVE).write_bytes(b"a\xff\na\xfe\na\xff\n")
    (tmp_path / f"{LIVE}.1").write_bytes(b"a\xfe\na\xfd\n")
    assert_rows_equal(
        log_file_summary(LogFolder(spark, str(tmp_path)).read_all()),
        [(LIVE, 3, 0, None, None, 2, 1), (f"{LIVE}.1", 2, 0, None, None, 2, 1)],
    )


@pytest.mark.parametrize(("tasks", "batch_rows"), [(1, 100), (7, 1)])
def test_summary_handles_duplicate_empty_and_null_lines(
    spark, set_option, tasks, batch_rows
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    early, late = at("02-28 23:00"), at("02-29 01:00")
    own_line = make_log_line(early, LAUNCH_REQUEST)
    shared_line = make_log_line(late, LAUNCH_REQUEST)
    lines_by_file = {
        OWN: [own_line, own_line, shared_line, shared_line, "", None],
        NEXT: [shared_line, f"{shared_line} ", " ", None, None],
        None: ["", "", "a"],
    }
    rows = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    lines_df = spark.createDataFrame(rows, "file_name string, line string").coalesce(1)
    assert_rows_equal(
        log_file_summary(lines_df, tasks),
        [
            (OWN, 6, 4, early, late, 4, 4),
            (NEXT, 5, 2, late, late, 4, 3),
            (None, 3, 0, None, None, 2, 2),
        ],
    )
    assert_rows_equal(log_file_summary(lines_df.limit(0), tasks), [])


def test_restore_log_folder_round_trip(sources_of):
    assert_rows_equal(
        restore_log_folder(sources_of(access_log=LINES).log_lines).read_all(), LINES
    )


def test_skewed_file_is_compressed_in_parallel(spark, set_option):
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    file_name = F.when(F.col("id") % 100 > 0, OWN).otherwise(LIVE).alias("file_name")
    lines_df = spark.range(8000, numPartitions=8).select(
        file_name, F.hex("id").alias("line")
    )
    folder = restore_log_folder(lines_df)
    assert_rows_equal(folder.read_all(), lines_df.collect())
    content = (
        spark.read.format("binaryFile").load(f"{folder.path}/{OWN}").first().content
    )
    assert content.count(b"\x1f\x8b\x08\x00") >= 4


def test_single_partition_input_is_compressed_in_parallel(
    spark, set_option, monkeypatch
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(log_folder, "_LINES_PER_RUN", 50)
    file_name = F.when(F.col("id") > 0, OWN).otherwise(LIVE).alias("file_name")
    lines_df = spark.range(1000, numPartitions=1).select(
        file_name, F.hex("id").alias("line")
    )
    folder = restore_log_folder(lines_df)
    assert_rows_equal(folder.read_all(), lines_df.collect())
    content = (
        spark.read.format("binaryFile").load(f"{folder.path}/{OWN}").first().content
    )
    assert content.count(b"\x1f\x8b\x08\x00") >= 3


def test_continuous_stream_processes_backlog_in_one_parallel_batch(spark, tmp_path):
    lines = [*LINES, *((NEXT, str(number)) for number in range(100))]
    write_log_files(tmp_path / "logs" / "access.log.d", [(OWN, "nested")])
    folder = LogFolder(spark, write_log_files(tmp_path / "logs", lines))
    batches = []
    stream = folder.stream(continuous=True).withColumn("task", F.spark_partition_id())
    runner = StreamRunner(str(tmp_path / "job"))
    runner.for_each_batch(
        stream, lambda df, _: batches.append(df.collect())
    ).awaitTermination()
    (batch,) = batches
    assert sorted(row[:2] for row in batch) == sorted(
        line for line in lines if line[0] != LIVE
    )
    assert len({row.task for row in batch if row.file_name == NEXT}) > 2

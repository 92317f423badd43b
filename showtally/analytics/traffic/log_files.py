"""Per-file access log statistics and coverage checks for daily log file selection."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.sources.access_log import parse_lines
from showtally.sources.inputs import Sources
from showtally.sources.log_folder import (
    parse_archive_day,
    collect_archive_names,
    repartition_lines,
    files_for_day_column,
    restore_log_folder,
)


def _count_lines_per_batch(lines: DataFrame) -> DataFrame:
    """Count each file's identical lines per Arrow batch, returning the count as ``copies``.

    The same line may appear again in a later batch. Spark's built-in partial aggregation is
    avoided because it would buffer the entire archive that a task decompresses.
    """
    keys = ["file_name", "line"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select([*keys, "count_all"])
            yield from counts.rename_columns([*keys, "copies"]).to_batches()

    return lines.select(*keys).mapInArrow(
        aggregate_batches, "file_name string, line string, copies bigint"
    )


def log_file_summary(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return each file's line and request counts, time range and overlap with other files.

    A single shuffle and sort on the line text finds duplicates both within and across files.
    Duplicates are pre-aggregated so that a frequent line does not skew one partition.
    ``num_partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    num_partitions = num_partitions or int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    line_window = Window.partitionBy("line").orderBy("file_name")
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_file = F.first("file_name").over(full_window)
    last_file = F.last("file_name").over(full_window)
    flagged_df = repartition_lines(
        _count_lines_per_batch(lines), num_partitions, "line"
    ).withColumns(
        {
            "is_first_in_file": F.row_number().over(line_window)
            == F.rank().over(line_window),
            "is_shared": ~first_file.eqNullSafe(last_file),
        }
    )
    copies = F.col("copies")
    return (
        parse_lines(flagged_df)
        .groupBy("file_name")
        .agg(
            F.sum(copies).alias("line_count"),
            F.sum(F.when(F.col("ts").isNotNull(), copies).otherwise(0)).alias(
                "requests"
            ),
            F.min("ts").alias("first_time"),
            F.max("ts").alias("last_time"),
            F.count_if("is_first_in_file").alias("distinct_lines"),
            F.sum(F.when(F.col("is_shared"), copies).otherwise(0)).alias(
                "shared_lines"
            ),
        )
    )


def rotation_coverage(sources: Sources) -> DataFrame:
    """Return the files each daily run reads and the number of requests it finds and misses."""
    base_name = sources.settings.log_base_name
    archives = collect_archive_names(sources.log_lines, base_name)
    selected_files = files_for_day_column(base_name, F.col("day"), archives)
    is_selected = F.array_contains("chosen", F.col("file_name"))
    return (
        sources.requests.groupBy("day", "file_name")
        .count()
        .withColumn("chosen", selected_files)
        .groupBy(
            "day",
            F.get("chosen", 0).alias("first_file"),
            F.get("chosen", 1).alias("second_file"),
        )
        .agg(
            F.sum(F.when(is_selected, F.col("count")).otherwise(0)).alias(
                "requests_found"
            ),
            F.sum(F.when(is_selected, 0).otherwise(F.col("count"))).alias(
                "requests_missed"
            ),
        )
    )


def archive_delays(requests: DataFrame, base_name: str) -> DataFrame:
    """Count archived requests by the delay in days from request date to archive date.

    Delays of 0 and 1 are normal. ``share_by_then`` is the cumulative share of requests, which
    indicates the lookback window that a restatement needs.
    """
    delay = F.datediff(parse_archive_day(base_name, F.col("file_name")), "day").alias(
        "days_later"
    )
    delays_df = (
        requests.groupBy("day", "file_name")
        .count()
        .filter(delay.isNotNull())
        .groupBy(delay)
        .agg(F.sum("count").alias("requests"), F.count("*").alias("days"))
    )
    cumulative_requests = F.sum("requests").over(Window.orderBy("days_later"))
    total_requests = F.sum("requests").over(Window.partitionBy())
    return delays_df.withColumn("share_by_then", cumulative_requests / total_requests)


def query_log_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time range, malformed lines and overlap of each access log in a folder."""
    logs = restore_log_folder(Sources.parquet(spark, data_dir).log_lines)
    return log_file_summary(logs.read_all(), logs.tasks_to_hold())


def query_rotated_log_day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rotated files selected for each day and the number of requests they miss."""
    return rotation_coverage(Sources.parquet(spark, data_dir))


def query_log_archive_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of delays, in days, between a request and its archive."""
    sources = Sources.parquet(spark, data_dir)
    return archive_delays(sources.requests, sources.settings.log_base_name)

"""Compute strict daily counts in bulk, storing only days whose log files have no parse errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.jobs.warehouse import create_temp_warehouse
from showtally.metrics.auth import identity_counts
from showtally.settings import LAUNCH, LOGIN
from showtally.sinks.parquet import DayPartitionedTable
from showtally.sources.inputs import Sources
from showtally.sources.log_faults import (
    BAD_TIMES,
    BAD_TOKENS,
    parse_error_aggregates,
    parse_lines_with_actions,
)
from showtally.sources.log_folder import collect_archive_names, files_for_day_column
from showtally.workspace import materialize, materialize_as_parquet


def run_strict_days(sources: Sources, counts: DayPartitionedTable) -> DataFrame:
    """Validate every day with a request as a strict daily run would, and upsert those that pass.

    A run fails on any parse error in the files it reads, even if the line belongs to another day.
    Returns each day's ``outcome``, error counts and first ``bad_file``. The logs are parsed once,
    regardless of the number of days.
    """
    base_name = sources.settings.log_base_name
    identity = F.when(F.col("action").isin(LOGIN, LAUNCH), F.col("identity")).alias(
        "identity"
    )
    log_summary = materialize_as_parquet(
        parse_lines_with_actions(sources.log_lines, sources.settings)
        .groupBy("file_name", "day", "action", identity)
        .agg(*parse_error_aggregates().values())
    )
    day_files = files_for_day_column(
        base_name, F.col("day"), collect_archive_names(log_summary, base_name)
    )
    error_totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (BAD_TIMES, BAD_TOKENS)
    ]
    has_errors = F.col(BAD_TIMES) + F.col(BAD_TOKENS) > 0
    requests = log_summary.filter(F.col("day").isNotNull())
    runs = materialize(
        requests.select("day")
        .distinct()
        .withColumn("file_name", F.explode(day_files))
        .join(log_summary.groupBy("file_name").agg(*error_totals), "file_name", "left")
        .groupBy("day")
        .agg(
            *error_totals,
            F.min(F.when(has_errors, F.col("file_name"))).alias("bad_file")
        )
        .withColumn("outcome", F.when(has_errors, "failed").otherwise("stored"))
    )
    visible_action = F.when(
        F.array_contains(day_files, F.col("file_name")), F.col("action")
    )
    daily_counts = identity_counts(requests.withColumn("action", visible_action))
    counts.upsert(daily_counts.join(runs.filter(~has_errors), "day", "left_semi"))
    return runs.select("day", "outcome", BAD_TIMES, BAD_TOKENS, "bad_file")


def query_strict_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's strict-run outcome and errors, with the stored counts of passing days."""
    counts = create_temp_warehouse(spark).identity_counts
    runs = run_strict_days(Sources.parquet(spark, data_dir), counts)
    return runs.join(counts.read(), "day", "left")

"""Restate the stored login and active-user counts to include lines written to the wrong log file.

A daily run reads only the files expected to contain that day's lines. Lines that arrive days late,
or after a missed log rotation, end up in other files.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.jobs.warehouse import Warehouse, create_temp_warehouse
from showtally.metrics.auth import identity_counts
from showtally.operators.series import align_series, collect_distinct_days
from showtally.settings import LAUNCH, LOGIN
from showtally.sinks.parquet import DayPartitionedTable
from showtally.sources.inputs import Sources
from showtally.sources.log_folder import collect_archive_names, files_for_day_column
from showtally.workspace import materialize

logger = logging.getLogger(__name__)

_REPORT_COLUMN_NAMES = {"new_logins": "user_logined", "new_dau": "dau"}


def daily_run_counts(sources: Sources) -> DataFrame:
    """Return the counts a daily run would produce, for every day with a request in any file."""
    base_name = sources.settings.log_base_name
    archives = collect_archive_names(sources.log_lines, base_name)
    day_files = files_for_day_column(base_name, F.col("day"), archives)
    visible_action = F.when(
        F.array_contains(day_files, F.col("file_name")), F.col("action")
    )
    return identity_counts(sources.requests.withColumn("action", visible_action))


def _find_restatements(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return the old and new counts for stored days where the recount from ``events`` is higher.

    A lower recount means that some of the day's log files are missing. Such days are skipped with
    a warning.
    """
    old_counts = stored.toDF("day", "old_logins", "old_dau")
    new_counts = identity_counts(events).toDF("day", "new_logins", "new_dau")
    changes = materialize(
        align_series(old_counts, new_counts)
        .fillna(0, list(_REPORT_COLUMN_NAMES))
        .filter("old_logins != new_logins OR old_dau != new_dau")
        .select("day", "old_logins", "new_logins", "old_dau", "new_dau")
    )
    is_lower = F.expr("(new_logins < old_logins OR new_dau < old_dau) IS TRUE")
    if skipped_days := collect_distinct_days(changes.filter(is_lower)):
        logger.warning(
            "not restated, as logs are missing: %s", ", ".join(map(str, skipped_days))
        )
    return changes.filter(~is_lower)


def restate(sources: Sources, counts: DayPartitionedTable) -> DataFrame:
    """Recount from all files, upsert the days that increase, and return old and new counts."""
    changes = _find_restatements(counts.read(), sources.auth_events(LOGIN, LAUNCH))
    counts.upsert(changes.withColumnsRenamed(_REPORT_COLUMN_NAMES))
    return changes


def restate_report(
    sources: Sources, warehouse: Warehouse, days: Collection[date]
) -> DataFrame:
    """Restate the given days of the stored daily report, and return the old and new counts.

    ``update_time`` is preserved because it records when the other metrics were read, which
    determines whether a row is final.
    """
    stored = warehouse.report.read().filter(F.col("processing_date").isin(list(days)))
    events = sources.auth_events(LOGIN, LAUNCH, days=days)
    changes = _find_restatements(
        stored.select("processing_date", *_REPORT_COLUMN_NAMES.values()), events
    )
    corrected = stored.drop(*_REPORT_COLUMN_NAMES.values()).join(
        changes.withColumnsRenamed(_REPORT_COLUMN_NAMES),
        F.col("processing_date") == F.col("day"),
    )
    warehouse.report.upsert(materialize(corrected))
    return changes


def query_late_log_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose login or active-user count changes once late log lines are included."""
    sources = Sources.parquet(spark, data_dir)
    counts = create_temp_warehouse(spark).identity_counts
    counts.upsert(daily_run_counts(sources))
    return restate(sources, counts)

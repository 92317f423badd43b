"""Jobs that write the daily report: scheduled runs, date-range backfills and catch-up runs."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.times import timestamp_lit
from showtally.jobs.room_registry import RoomRegistry
from showtally.jobs.warehouse import Warehouse, create_temp_warehouse
from showtally.operators.series import date_range
from showtally.plans.columns import DAILY_METRICS
from showtally.plans.daily import build_daily_report
from showtally.plans.schedule import resolve_reporting_day, find_unclosed_days
from showtally.sources.inputs import Sources
from showtally.sources.log_faults import BAD_TIMES, BAD_TOKENS, validate_log_lines
from showtally.sources.log_folder import LogFolder, restore_log_folder
from showtally.sources.schemas import SHOWS
from showtally.workspace import cached, materialize

EXAMPLE_RUN_TIMES = (
    datetime(2024, 3, 3, 0, 5),
    datetime(2024, 3, 17, 13, 5),
    datetime(2024, 3, 18, 0, 5),
    datetime(2024, 3, 18, 20, 5),
)


def run_daily(
    sources: Sources,
    logs: LogFolder,
    warehouse: Warehouse,
    run_time: datetime,
    processing_time: datetime | None = None,
    registry: RoomRegistry | None = None,
) -> date:
    """Upsert the reporting day's row, append it to the run log, and return that day.

    Reads only the one or two log files covering the day and, given a ``registry``, only recent
    shows. In strict mode, an invalid timestamp or token in those files fails before any write.
    """
    day = resolve_reporting_day(run_time, processing_time)
    sources = sources.with_log(logs.read_day(day))
    if sources.settings.strict_logs:
        validate_log_lines(sources.log_lines, sources.settings, BAD_TIMES, BAD_TOKENS)
    rooms = registry.rooms_through(sources, day) if registry else None
    with cached(sources.on_days(SHOWS, [day])) as shows:
        report = build_daily_report(sources, [day], rooms, shows)
        report_row = materialize(
            report.withColumn("update_time", timestamp_lit(run_time))
        )
    warehouse.report.upsert(report_row)
    warehouse.run_log.append(report_row)
    return day


def upsert_report_days(
    sources: Sources, warehouse: Warehouse, days: Collection[date], run_time: datetime
) -> None:
    """Compute ``days`` in one pass over all log files and upsert them, preserving other days.

    In strict mode, an invalid timestamp in any file fails the run.
    """
    if sources.settings.strict_logs:
        validate_log_lines(sources.log_lines, sources.settings, BAD_TIMES)
    warehouse.report.upsert(
        build_daily_report(sources, days).withColumn(
            "update_time", timestamp_lit(run_time)
        )
    )


def catch_up(sources: Sources, warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Backfill and return the final rows for days that the scheduler never closed.

    A row written after its day ended is already final and is not recomputed.
    """
    unclosed_days = materialize(find_unclosed_days(sources.runs))
    finalized = warehouse.report.read().filter(
        F.to_date("update_time") > F.col("processing_date")
    )
    pending = unclosed_days.join(finalized, "processing_date", "left_anti")
    days = [row.processing_date for row in pending.collect()]
    if days:
        upsert_report_days(sources, warehouse, days, run_time)
    stored = warehouse.report.read().join(unclosed_days, "processing_date")
    return stored.select("id", "processing_date", "last_run_time", *DAILY_METRICS)


def query_daily_report_job(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = EXAMPLE_RUN_TIMES,
) -> DataFrame:
    """Run the scheduled job on log files at each of ``run_times`` and return the report table."""
    sources = Sources.parquet(spark, data_dir)
    logs = restore_log_folder(sources.access_log_lines)
    warehouse = create_temp_warehouse(spark)
    for run_time in run_times:
        run_daily(sources, logs, warehouse, run_time)
    return warehouse.report.read()


def query_daily_report_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 22),
    last_day: date = date(2024, 3, 18),
) -> DataFrame:
    """Compute, store and return the 18-metric daily report for a date range in a single job."""
    sources = Sources.parquet(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    upsert_report_days(
        sources, warehouse, date_range(first_day, last_day), sources.settings.now()
    )
    return warehouse.report.read().drop("update_time")


def query_report_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final report rows for days whose closing run was missed."""
    sources = Sources.parquet(spark, data_dir)
    return catch_up(sources, create_temp_warehouse(spark), sources.settings.now())

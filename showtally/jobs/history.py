"""Jobs that store historical metrics: the history backfill and per-run snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from showtally.functions.times import day_key, timestamp_lit
from showtally.jobs.warehouse import Warehouse, create_temp_warehouse
from showtally.plans.history import build_history_report
from showtally.plans.snapshots import metric_snapshots
from showtally.sources.inputs import Sources
from showtally.sources.log_faults import BAD_TIMES, validate_log_lines
from showtally.sources.log_folder import restore_log_folder
from showtally.sources.schemas import RUNS

EXAMPLE_RUN_TIMES = (datetime(2024, 3, 18, 21), datetime(2024, 3, 18, 22))


def backfill_history(
    sources: Sources, warehouse: Warehouse, run_time: datetime, trim: bool = True
) -> None:
    """Atomically insert the history report's new days, leaving existing days unchanged.

    In strict mode, an invalid timestamp in any access log fails the run. Tokens are counted as is.
    """
    if sources.settings.strict_logs:
        validate_log_lines(sources.access_log_lines, sources.settings, BAD_TIMES)
    metadata_cols = {
        "id": day_key("processing_date", sources.settings.zone),
        "update_time": timestamp_lit(run_time),
    }
    warehouse.history.insert_new(
        build_history_report(sources, trim).withColumns(metadata_cols)
    )


def store_snapshots(sources: Sources, warehouse: Warehouse) -> None:
    """Append a metric snapshot for each daily run without one, reading only those runs' days."""
    pending_runs = sources.runs.join(warehouse.snapshots.read(), "run_id", "left_anti")
    warehouse.snapshots.append(
        metric_snapshots(sources.with_tables({RUNS: pending_runs}))
    )


def query_history_backfill_job(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = EXAMPLE_RUN_TIMES,
) -> DataFrame:
    """Run the backfill on log files at each of ``run_times`` and return the history table."""
    sources = Sources.parquet(spark, data_dir)
    logs = restore_log_folder(sources.log_lines)
    warehouse = create_temp_warehouse(spark)
    for run_time in run_times:
        backfill_history(sources.with_log(logs.read_all()), warehouse, run_time)
    return warehouse.history.read()


def query_metric_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 18 metrics as of each scheduled run, before later runs overwrote them."""
    warehouse = create_temp_warehouse(spark)
    store_snapshots(Sources.parquet(spark, data_dir), warehouse)
    return warehouse.snapshots.read()

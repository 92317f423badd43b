"""Take over a report table maintained by another program, and backfill its missing metrics."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import functions as F

from showtally.functions.times import timestamp_lit
from showtally.jobs.warehouse import Warehouse
from showtally.operators.series import collect_distinct_days
from showtally.plans.columns import DAILY_METRICS
from showtally.plans.daily import build_daily_report
from showtally.sources.inputs import Sources
from showtally.workspace import materialize

_DAY_COLUMN = "processing_date"


def take_over(
    sources: Sources, warehouse: Warehouse, days: Collection[date], run_time: datetime
) -> None:
    """Upsert the rows for ``days``, and backfill null metrics in earlier stored rows.

    Earlier rows keep their non-null values and ``update_time``, and missing earlier days are not
    inserted. Everything is computed in one pass and written in one upsert, so an interrupted run is
    safe to retry. A table with a missing column is rejected before any computation.
    """
    has_null_metric = " OR ".join(f"{name} IS NULL" for name in DAILY_METRICS)
    incomplete = materialize(
        warehouse.report.read()
        .filter(F.col(_DAY_COLUMN) < min(days))
        .filter(has_null_metric)
    )
    recomputed = build_daily_report(
        sources, [*collect_distinct_days(incomplete, _DAY_COLUMN), *days]
    )
    merged_columns = {
        name: F.coalesce(F.col("stored")[name], name) for name in incomplete.columns
    }
    warehouse.report.upsert(
        recomputed.withColumn("update_time", timestamp_lit(run_time))
        .join(
            incomplete.select(_DAY_COLUMN, F.struct("*").alias("stored")),
            _DAY_COLUMN,
            "left",
        )
        .withColumns(merged_columns)
    )

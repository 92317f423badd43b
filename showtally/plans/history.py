"""The history report: 11 metrics for every day on record.

Some definitions differ from the daily report's. Registrations come from the log and logins count
raw tokens; payment times are shifted; a null room does not count as a new host; and the host total
is 0 on days without shows. ``plans.reconciliation`` measures the differences.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.metrics.auth import compute_auth_history
from showtally.metrics.gifts import compute_gift_metrics
from showtally.metrics.hosts import host_history
from showtally.metrics.payments import compute_recharge_metrics
from showtally.operators.frames import conform_to_schema
from showtally.operators.series import align_series
from showtally.plans.columns import HISTORY_SCHEMA
from showtally.sources.inputs import Sources

_REPORT_COLUMN_MAPPING = {
    "day": "processing_date",
    "new_hosts": "new_compere",
    "active_hosts": "active_compere",
    "total_hosts": "total_compere",
    "registrations": "user_registered",
    "login_tokens": "user_logined",
}


def build_history_report(sources: Sources, trim: bool = True) -> DataFrame:
    """Build one row per day with activity. ``trim`` drops days before the first fully logged day."""
    series = align_series(
        host_history(sources.shows),
        compute_gift_metrics(sources.gifts),
        compute_auth_history(sources),
        compute_recharge_metrics(
            sources.payments, sources.settings.history_payment_shift_hours
        ),
    )
    if trim:
        logged_days = F.count("login_tokens").over(Window.orderBy("day"))
        series = series.withColumn("logged_days", logged_days).filter(
            F.col("logged_days") > 0
        )
    return conform_to_schema(
        series.withColumnsRenamed(_REPORT_COLUMN_MAPPING), HISTORY_SCHEMA
    ).fillna(0)


def query_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history report from the first fully logged day onward, without storing it."""
    return build_history_report(Sources.parquet(spark, data_dir))


def query_history_report_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history report for all days, including those before the logs begin."""
    return build_history_report(Sources.parquet(spark, data_dir), trim=False)

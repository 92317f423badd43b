"""Reconciliation of metric differences between the daily report and the history report."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE
from showtally.functions.times import DAY, HOUR, timestamp_lit, interval_lit
from showtally.metrics.accounts import registrations
from showtally.metrics.auth import is_counted_login
from showtally.metrics.hosts import get_first_shows, count_new_hosts
from showtally.metrics.payments import compute_recharge_metrics
from showtally.operators.series import (
    align_series,
    group_by_day,
    build_calendar,
    date_range,
    cumulative_sum,
)
from showtally.settings import LOGIN, SIGN_UP
from showtally.sources.inputs import Sources
from showtally.sources.schemas import PAYMENTS, SHOWS


def _compute_log_metrics(events: DataFrame) -> DataFrame:
    """Compute the log metrics of both reports in a single scan of the log."""
    return events.groupBy("day").agg(
        F.count(F.when(F.col("action") == SIGN_UP, F.col("token"))).alias("sign_ups"),
        F.count_distinct(F.when(F.col("action") == LOGIN, F.col("token"))).alias(
            "login_tokens"
        ),
        F.count_distinct(F.when(is_counted_login(), F.col("identity"))).alias(
            "user_logined"
        ),
    )


def _compute_shifted_recharge_metrics(
    sources: Sources, days: Collection[date]
) -> DataFrame:
    shift_hours = sources.settings.history_payment_shift_hours
    start, end = (
        timestamp_lit(day) - interval_lit(shift_hours * HOUR)
        for day in (min(days), max(days) + DAY)
    )
    payments = sources.payments.filter(F.col("complete_time").between(start, end))
    return compute_recharge_metrics(payments, shift_hours).toDF(
        "day", "shifted_payers", "shifted_amount"
    )


def reconcile_reports(sources: Sources, days: Collection[date]) -> DataFrame:
    """Compare, for each day, the six metrics that the two reports define differently."""
    series = align_series(
        build_calendar(sources.spark, days).withColumn("wanted", F.lit(True)),
        count_new_hosts(get_first_shows(sources.read(SHOWS, last=max(days)))),
        group_by_day(sources.on_days(SHOWS, days), "start_time").agg(
            F.count("*").alias("shows")
        ),
        registrations(sources.accounts_created_on(days)),
        _compute_log_metrics(sources.auth_events(SIGN_UP, LOGIN, days=days)),
        compute_recharge_metrics(sources.on_days(PAYMENTS, days)),
        _compute_shifted_recharge_metrics(sources, days),
    ).fillna(0)
    hosts_on_show_days = F.when(
        F.col("shows") > 0, cumulative_sum("new_hosts")
    ).otherwise(0)
    series = series.withColumns(
        {
            "total_compere": cumulative_sum("new_hosts"),
            "total_hosts": hosts_on_show_days,
        }
    )
    history_columns = {
        "new_compere": "new_hosts",
        "total_compere": "total_hosts",
        "user_registered": "sign_ups",
        "user_logined": "login_tokens",
        "user_recharged": "shifted_payers",
        "recharged_amount": "shifted_amount",
    }
    metric_pairs = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).cast(MONEY_TYPE).alias("daily_value"),
            F.col(history_column).cast(MONEY_TYPE).alias("history_value"),
        )
        for metric, history_column in history_columns.items()
    )
    return (
        series.filter("wanted")
        .select("day", F.inline(F.array(*metric_pairs)))
        .withColumn(
            "difference",
            (F.col("history_value") - F.col("daily_value")).cast(MONEY_TYPE),
        )
    )


def query_report_path_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 22),
    last_day: date = date(2024, 3, 18),
) -> DataFrame:
    """Return the per-day difference between the daily and history reports for six metrics."""
    return reconcile_reports(
        Sources.parquet(spark, data_dir), date_range(first_day, last_day)
    )

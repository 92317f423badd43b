"""The daily report: 18 metrics for any set of days, in one Spark plan."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.times import day_key, timestamp_lit
from showtally.metrics import hosts
from showtally.metrics.accounts import registrations, total_users
from showtally.metrics.auth import identity_counts
from showtally.metrics.gifts import compute_gift_metrics
from showtally.metrics.payments import compute_recharge_metrics
from showtally.operators.containment import filter_games_to_show_range
from showtally.operators.frames import conform_to_schema, empty_frame, union_by_name
from showtally.operators.series import (
    align_series,
    build_calendar,
    collect_distinct_days,
    cumulative_sum,
)
from showtally.plans.columns import REPORT_SCHEMA
from showtally.settings import LAUNCH, LOGIN
from showtally.sources.inputs import Sources
from showtally.sources.schemas import DATED_TABLES, GAMES, GIFTS, PAYMENTS, SHOWS


def build_daily_report(
    sources: Sources,
    days: Collection[date],
    first_shows: DataFrame | None = None,
    shows: DataFrame | None = None,
) -> DataFrame:
    """Build one report row for each of ``days``, filling missing metrics with 0.

    Tables are filtered to these days at the source, with two exceptions: a show's game may be played
    after the last day, and a host is new only if no earlier show exists. To skip that history scan,
    pass ``first_shows`` with every room's ``first_start``. Pass ``shows`` to reuse shows already
    loaded for these days.
    """
    if not days:
        return empty_frame(sources.spark, REPORT_SCHEMA)
    if first_shows is None:
        first_shows = hosts.get_first_shows(sources.read(SHOWS, last=max(days)))
    if shows is None:
        shows = sources.on_days(SHOWS, days)
    return build_report_rows(
        sources,
        days,
        hosts.count_new_hosts(first_shows),
        hosts.count_daily_shows(shows),
        hosts.count_interactive_shows(
            shows, filter_games_to_show_range(shows, sources.read(GAMES, min(days)))
        ),
        hosts.count_games_by_type(sources.on_days(GAMES, days)),
        compute_gift_metrics(sources.on_days(GIFTS, days)),
        compute_recharge_metrics(sources.on_days(PAYMENTS, days)),
        identity_counts(sources.auth_events(LOGIN, LAUNCH, days=days)),
        registrations(sources.accounts_created_on(days)),
        build_total_user_series(sources),
    )


def build_total_user_series(sources: Sources) -> DataFrame:
    """Assign the undated ``total_user`` to ``date.min`` so every day's running total includes it."""
    user_count = total_users(sources.accounts, sources.devices)
    return user_count.withColumn("day", F.to_date(timestamp_lit(date.min)))


def build_report_rows(
    sources: Sources, days: Collection[date], *series: DataFrame
) -> DataFrame:
    """Build the report rows for ``days``. ``series`` must include the full history of new hosts."""
    aligned = align_series(
        build_calendar(sources.spark, days).withColumn("wanted", F.lit(True)), *series
    )
    report_df = aligned.withColumns(
        {
            "id": day_key("day", sources.settings.zone),
            "processing_date": F.col("day"),
            "total_compere": cumulative_sum("new_hosts"),
            "total_user": cumulative_sum("total_user"),
        }
    )
    return conform_to_schema(report_df.filter("wanted"), REPORT_SCHEMA).fillna(0)


def query_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 18 metrics for every day with a show, game, gift or payment, without storing them."""
    sources = Sources.parquet(spark, data_dir)
    event_times = union_by_name(
        *(sources.read(t).select(t.time_column).toDF("time") for t in DATED_TABLES)
    )
    return build_daily_report(sources, collect_distinct_days(event_times, "time"))

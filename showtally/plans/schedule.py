"""Validate report job runs, resolve their reporting days, and detect days left unclosed.

The job runs about hourly. A run in the first hour of a day closes the previous day.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.times import HOUR, hour_start, interval_lit
from showtally.operators.series import align_series, group_by_day, fill_calendar
from showtally.sources.inputs import Sources

# Command-line arguments that select the history report.
HISTORY_COMMANDS = ("summarize", "s")
DAY_CLOSE_GRACE_PERIOD = HOUR


class FutureProcessingTimeError(ValueError):
    """Raised when the requested processing time is in a later hour than the run time."""


def resolve_reporting_day(
    run_time: datetime, processing_time: datetime | None = None
) -> date:
    """Return the reporting day for ``processing_time``, which defaults to ``run_time``."""
    effective_time = processing_time or run_time
    if (effective_time.date(), effective_time.hour) > (run_time.date(), run_time.hour):
        raise FutureProcessingTimeError(
            f"processing time {effective_time} is in a later hour than {run_time}"
        )
    return (effective_time - DAY_CLOSE_GRACE_PERIOD).date()


def route_runs(runs: DataFrame) -> DataFrame:
    """Classify each run by ``outcome`` and derive ``processing_date`` for daily report runs."""
    effective_time = F.coalesce("processing_time", "run_time")
    outcome = (
        F.when(hour_start(effective_time) > F.col("run_time"), "rejected")
        .when(F.col("argument").isNull(), "daily")
        .when(F.col("argument").isin(*HISTORY_COMMANDS), "history")
        .otherwise("unrecognized")
    )
    day = F.when(
        outcome == "daily",
        F.to_date(effective_time - interval_lit(DAY_CLOSE_GRACE_PERIOD)),
    )
    return runs.select(
        "run_id", "run_time", outcome.alias("outcome"), day.alias("processing_date")
    )


def filter_daily_runs(runs: DataFrame) -> DataFrame:
    """Return the valid daily report runs."""
    return route_runs(runs).filter(F.col("outcome") == "daily").drop("outcome")


def find_unclosed_days(runs: DataFrame) -> DataFrame:
    """Return past days that no run reported on after they ended, with their ``last_run_time``."""
    daily_runs = filter_daily_runs(runs)
    reported_days = group_by_day(daily_runs, "processing_date").agg(
        F.max("run_time").alias("last_run_time")
    )
    latest_run_day = daily_runs.agg(F.to_date(F.max("run_time")).alias("day")).dropna()
    is_closed = F.coalesce(F.to_date("last_run_time") > F.col("day"), F.lit(False))
    return (
        fill_calendar(align_series(reported_days, latest_run_day))
        .withColumn("is_past", F.lead("day").over(Window.orderBy("day")).isNotNull())
        .filter(F.col("is_past") & ~is_closed)
        .select(F.col("day").alias("processing_date"), "last_run_time")
    )


def build_reporting_day_slice(sources: Sources) -> DataFrame:
    """Return each run's outcome and, for daily runs, the source row counts of its reporting day."""
    grouped_sources = {
        "shows": group_by_day(sources.shows, "start_time"),
        "games": group_by_day(sources.games, "game_start"),
        "gifts": group_by_day(sources.gifts, "send_time"),
        "payments": group_by_day(sources.payments, "complete_time"),
    }
    daily_counts = align_series(
        *(
            grouped.agg(F.count("*").alias(name))
            for name, grouped in grouped_sources.items()
        )
    )
    is_daily = F.col("outcome") == "daily"
    count_columns = (
        F.when(is_daily, F.coalesce(name, F.lit(0))).alias(name)
        for name in grouped_sources
    )
    return (
        route_runs(sources.runs)
        .join(daily_counts, F.col("processing_date") == F.col("day"), "left")
        .select("run_id", "outcome", "processing_date", *count_columns)
    )


def query_reporting_day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, reporting day and source row counts for each report job run."""
    return build_reporting_day_slice(Sources.parquet(spark, data_dir))

"""Point-in-time snapshots of the daily report for all scheduled runs, computed in one pass.

Every metric is expressed as increments; for distinct counts, a member adds 1 at its first
occurrence. A snapshot is the sum of the increments up to the run time, which avoids scanning the
sources once per run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.times import HOUR, hour_start, interval_lit
from showtally.metrics.accounts import count_eligible_device_rows
from showtally.metrics.hosts import get_first_shows, aggregate_show_starts
from showtally.operators.containment import first_games, filter_games_to_show_range
from showtally.operators.frames import conform_to_schema, filter_not_null, union_by_name
from showtally.operators.salting import SaltedFrame
from showtally.operators.series import collect_distinct_days
from showtally.plans.columns import DAILY_METRICS, SNAPSHOT_SCHEMA
from showtally.plans.increments import (
    MEMBER_KEY,
    select_increments,
    build_log_activity,
    get_member_increments,
    get_member_occurrences,
    get_additive_increments,
    build_table_activity,
)
from showtally.plans.schedule import filter_daily_runs
from showtally.sources.inputs import Sources
from showtally.sources.schemas import DATED_TABLES, GAMES, SHOWS


def metric_snapshots(sources: Sources) -> DataFrame:
    """Return one row per valid daily run, with its day's 18 metrics as of its ``run_time``."""
    runs = filter_daily_runs(sources.runs)
    days = collect_distinct_days(runs, "processing_date")
    filtered_sources = sources.with_tables(
        {table: sources.on_days(table, days) for table in DATED_TABLES}
    )
    activity = build_table_activity(filtered_sources)
    occurrences = get_member_occurrences(
        union_by_name(activity, build_log_activity(filtered_sources, days))
    )
    increments = union_by_name(
        get_additive_increments(activity),
        get_member_increments(
            occurrences.groupBy(*MEMBER_KEY).agg(F.min("at").alias("at"))
        ),
        _new_host_increments(sources.read(SHOWS, last=max(days, default=None))),
        _interactive_increments(
            filtered_sources.shows, sources.read(GAMES, min(days, default=None))
        ),
        _account_increments(sources.accounts, sources.devices),
    )
    snapshot_points = runs.withColumns(
        {"day": F.col("processing_date"), "at": F.col("run_time")}
    )
    # From here on the data is small: only a few rows per hour and run.
    timeline = union_by_name(
        _sum_increments_between_runs(increments, runs), snapshot_points
    )
    windows = dict.fromkeys(DAILY_METRICS, Window.partitionBy("day").orderBy("at"))
    windows["total_compere"] = Window.orderBy("day", "at")
    windows["total_user"] = Window.orderBy(F.asc_nulls_first("at"))
    running_totals = timeline.withColumns(
        {name: F.sum(name).over(w) for name, w in windows.items()}
    )
    return conform_to_schema(
        filter_not_null(running_totals, "run_id"), SNAPSHOT_SCHEMA
    ).fillna(0)


def _new_host_increments(shows: DataFrame) -> DataFrame:
    has_room = F.col("rid").isNotNull().cast("int")
    return select_increments(
        get_first_shows(shows),
        "first_start",
        new_compere=F.lit(1),
        total_compere=has_room,
    )


def _interactive_increments(shows: DataFrame, games: DataFrame) -> DataFrame:
    # A show counts as interactive once it has closed and a game within it has started.
    return (
        first_games(shows, filter_games_to_show_range(shows, games))
        .groupBy("rid", "start_time")
        .agg(F.min(F.greatest("close_time", "first_game_start")).alias("at"))
        .join(aggregate_show_starts(shows), ["rid", "start_time"])
        .select(F.to_date("start_time").alias("day"), "at", "show_rows")
        .withColumnRenamed("show_rows", "interactive_show")
    )


def _account_increments(accounts: DataFrame, devices: DataFrame) -> DataFrame:
    # An account without a creation time keeps a null timestamp, which sorts before every run.
    account_counts = accounts.groupBy(
        F.col("active_device").alias("did"), F.col("created_time").alias("at")
    ).count()
    users = SaltedFrame(account_counts, "did").join(count_eligible_device_rows(devices))
    return union_by_name(
        select_increments(accounts, "created_time", user_registered=F.lit(1)),
        users.select("at", (F.col("count") * F.col("device_rows")).alias("total_user")),
    )


def _sum_increments_between_runs(increments: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum increments in buckets ending at the next run or full hour. Snapshots are unaffected."""
    previous_run_time = F.lag("run_time").over(
        Window.partitionBy("hour").orderBy("run_time")
    )
    run_intervals = (
        runs.select("run_time", hour_start("run_time").alias("hour"))
        .distinct()
        .withColumn("previous", previous_run_time)
    )
    is_next_run = (
        (hour_start("at") == F.col("hour"))
        & (F.col("at") <= F.col("run_time"))
        & (F.col("previous").isNull() | (F.col("at") > F.col("previous")))
    )
    bucket_end = F.coalesce("run_time", hour_start("at") + interval_lit(HOUR))
    return (
        increments.join(run_intervals, is_next_run, "left")
        .groupBy("day", bucket_end.alias("at"))
        .agg(*(F.sum(name).alias(name) for name in DAILY_METRICS))
    )

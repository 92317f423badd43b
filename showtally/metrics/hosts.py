"""Host, show and game metrics. A host (compere) is identified by the room id, ``rid``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.containment import with_has_game
from showtally.operators.frames import filter_not_null
from showtally.operators.series import (
    align_series,
    group_by_day,
    fill_calendar,
    cumulative_sum,
)
from showtally.settings import (
    CHEATING_DICE_GAME_ID,
    NORMAL_SHOW,
    PAID_SHOW,
    QNA_GAME_ID,
)
from showtally.sources.inputs import Sources

HOST_METRICS = (
    "new_compere",
    "active_compere",
    "total_compere",
    "normal_show",
    "paid_show",
    "interactive_show",
    "cheating_dice",
    "qna",
)


def show_type_predicates() -> dict[str, Column]:
    """Return the predicate for each show type, keyed by metric name."""
    return {
        "normal_show": F.col("type") == NORMAL_SHOW,
        "paid_show": F.col("type") == PAID_SHOW,
    }


def game_type_predicates() -> dict[str, Column]:
    """Return the predicate for each game type, keyed by metric name."""
    return {
        "cheating_dice": F.col("game_id") == CHEATING_DICE_GAME_ID,
        "qna": F.col("game_id") == QNA_GAME_ID,
    }


def _counts(predicates: dict[str, Column]) -> list[Column]:
    return [F.count_if(predicate).alias(name) for name, predicate in predicates.items()]


def get_first_shows(shows: DataFrame) -> DataFrame:
    """Return each room's ``first_start``. Shows with a null ``rid`` are grouped into one row."""
    return (
        filter_not_null(shows, "start_time")
        .groupBy("rid")
        .agg(F.min("start_time").alias("first_start"))
    )


def count_new_hosts(first_shows: DataFrame) -> DataFrame:
    """Count rooms by the day of their ``first_start``.

    ``new_compere`` counts a null ``rid`` as a host, matching the daily report. ``new_hosts``
    excludes it, so its cumulative sum is the number of hosts to date.
    """
    return group_by_day(first_shows, "first_start").agg(
        F.count("*").alias("new_compere"), F.count("rid").alias("new_hosts")
    )


def count_daily_shows(shows: DataFrame) -> DataFrame:
    """Count distinct rooms that start a show, normal shows and paid shows per day."""
    return group_by_day(shows, "start_time").agg(
        F.count_distinct("rid").alias("active_compere"),
        *_counts(show_type_predicates())
    )


def aggregate_show_starts(shows: DataFrame) -> DataFrame:
    """Group shows by room and start time, with the ``show_rows`` count and latest close time."""
    return (
        filter_not_null(shows, "rid", "start_time")
        .groupBy("rid", "start_time")
        .agg(F.max("close_time").alias("close_time"), F.count("*").alias("show_rows"))
    )


def count_interactive_shows(shows: DataFrame, games: DataFrame) -> DataFrame:
    """Count daily shows containing a game. Rows sharing a room and start all count if any has one."""
    interactive_shows = with_has_game(aggregate_show_starts(shows), games).filter(
        "has_game"
    )
    return group_by_day(interactive_shows, "start_time").agg(
        F.sum("show_rows").alias("interactive_show")
    )


def count_games_by_type(games: DataFrame) -> DataFrame:
    """Count cheating dice and Q&A games per day, including those played outside a show."""
    return group_by_day(games, "game_start").agg(*_counts(game_type_predicates()))


def host_history(shows: DataFrame) -> DataFrame:
    """Count new, active and cumulative hosts per day with a show. ``new_hosts`` is null if none."""
    return align_series(
        count_new_hosts(get_first_shows(shows)), count_daily_shows(shows)
    ).select(
        "day",
        "new_hosts",
        F.col("active_compere").alias("active_hosts"),
        cumulative_sum("new_hosts").alias("total_hosts"),
    )


def compute_daily_host_metrics(shows: DataFrame, games: DataFrame) -> DataFrame:
    """Compute ``HOST_METRICS`` for every calendar day from the first show or game to the last."""
    series = align_series(
        count_new_hosts(get_first_shows(shows)),
        count_daily_shows(shows),
        count_interactive_shows(shows, games),
        count_games_by_type(games),
    )
    daily_metrics = fill_calendar(series).withColumn(
        "total_compere", cumulative_sum("new_hosts")
    )
    return daily_metrics.select("day", *HOST_METRICS).fillna(0)


def query_host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, active and cumulative host counts for each day with a show, ordered by day."""
    return host_history(Sources.parquet(spark, data_dir).shows).orderBy("day")


def query_host_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's eight host, show and game metrics for every calendar day."""
    sources = Sources.parquet(spark, data_dir)
    return compute_daily_host_metrics(sources.shows, sources.games)

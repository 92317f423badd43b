"""Show-level game activity, gift attribution and income by format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.functions.money import currency_totals, total
from showtally.functions.times import HOUR, MICROSECOND, seconds_between, interval_lit
from showtally.metrics.hosts import aggregate_show_starts
from showtally.operators.airtime import build_front_show_timeline
from showtally.operators.containment import (
    SHOW_BOUNDS,
    count_contained_games,
    with_has_game,
)
from showtally.operators.copies import collapse_duplicates, expand_duplicates
from showtally.operators.frames import filter_not_null
from showtally.operators.running import aggregate_as_of
from showtally.operators.salting import reshuffle_for_skew_join
from showtally.operators.series import group_by_day
from showtally.settings import NORMAL_SHOW, PAID_SHOW, VCY
from showtally.sources.inputs import Sources
from showtally.workspace import materialize


def interactive_shows(shows: DataFrame, games: DataFrame) -> DataFrame:
    """Return the show rows that the report counts as interactive, with their ``games`` count.

    A row with no games is included if another row with the same room and start time has any.
    """
    shows_with_games = materialize(
        count_contained_games(shows, games).filter(F.col("games") > 0)
    )
    interactive_keys = reshuffle_for_skew_join(
        shows_with_games.select("rid", "start_time").distinct()
    )
    matched_shows = (
        collapse_duplicates(
            shows.withColumnRenamed("type", "show_type"), *SHOW_BOUNDS, "show_type"
        )
        .join(interactive_keys, ["rid", "start_time"])
        .join(shows_with_games, list(SHOW_BOUNDS), "left")
        .fillna(0, "games")
    )
    return expand_duplicates(matched_shows, *SHOW_BOUNDS, "show_type", "games")


def show_gift_attribution(shows: DataFrame, gifts: DataFrame) -> DataFrame:
    """Total gifts per room and start time, attributing each to the latest show on air when sent."""
    distinct_shows = aggregate_show_starts(shows).select(*SHOW_BOUNDS)
    timeline = materialize(build_front_show_timeline(distinct_shows)).withColumn(
        "state", F.struct("at", "front")
    )
    gift_totals = gifts.groupBy(
        F.col("compere_id").alias("rid"), F.col("send_time").alias("at"), "uuid"
    ).agg(F.count("*").alias("gifts"), *currency_totals())
    attributed_gifts = aggregate_as_of(
        gift_totals, timeline, ["rid"], "at", {"state": F.max}
    )
    show_totals = (
        filter_not_null(
            attributed_gifts.withColumn("start_time", F.col("state.front")),
            "start_time",
        )
        .groupBy("rid", "start_time")
        .agg(
            F.sum("gifts").alias("gifts"),
            F.count_distinct("uuid").alias("senders"),
            total("vcy_received").alias("vcy_received"),
            total("vfc_received").alias("vfc_received"),
        )
    )
    return distinct_shows.join(show_totals, ["rid", "start_time"], "left").fillna(0)


def show_format_yield(
    shows: DataFrame, games: DataFrame, gifts: DataFrame
) -> DataFrame:
    """Compute gift income per hour for normal and paid shows, with and without a game.

    A show's income is the room's cumulative income at close minus that just before the start. A
    gift therefore counts toward every show whose interval contains it, without a range join.
    """
    show_counts = (
        shows.filter(F.col("type").isin(NORMAL_SHOW, PAID_SHOW))
        .filter(F.col("close_time") > F.col("start_time"))
        .groupBy(*SHOW_BOUNDS, F.col("type").alias("show_type"))
        .agg(F.count("*").alias("copies"))
    )
    boundary_times = F.array(
        F.col("start_time") - interval_lit(MICROSECOND), "close_time"
    )
    show_boundaries = materialize(with_has_game(show_counts, games)).withColumn(
        "at", F.explode(boundary_times)
    )
    vcy_gifts = gifts.filter(F.col("money_type") == VCY).select(
        F.col("compere_id").alias("rid"), F.col("send_time").alias("at"), "t_price"
    )
    is_close = F.col("at") == F.col("close_time")
    count_at_close = F.when(is_close, F.col("copies"))
    show_seconds = F.sum(
        count_at_close * seconds_between("start_time", "close_time")
    ).cast("double")
    return (
        aggregate_as_of(show_boundaries, vcy_gifts, ["rid"], "at", {"t_price": F.sum})
        .groupBy("show_type", "has_game")
        .agg(
            F.sum(count_at_close).alias("shows"),
            (show_seconds / HOUR.total_seconds()).alias("show_hours"),
            total(count_at_close.otherwise(-F.col("copies")) * F.col("t_price")).alias(
                "vcy_received"
            ),
        )
        .withColumn("vcy_per_hour", safe_divide("vcy_received", "show_hours"))
    )


def query_shows_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily show and host counts by show type, including types the report ignores."""
    shows = Sources.parquet(spark, data_dir).shows
    return group_by_day(shows, "start_time", F.col("type").alias("show_type")).agg(
        F.count("*").alias("shows"), F.count_distinct("rid").alias("hosts")
    )


def query_games_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily game and room counts by game type, including types the report ignores."""
    return group_by_day(
        Sources.parquet(spark, data_dir).games, "game_start", "game_id"
    ).agg(F.count("*").alias("games"), F.count_distinct("room_id").alias("rooms"))


def query_interactive_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactive shows with the number of games each contains."""
    sources = Sources.parquet(spark, data_dir)
    return interactive_shows(sources.shows, sources.games)


def query_show_gift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gifts, senders and income per show, without double-counting gifts."""
    sources = Sources.parquet(spark, data_dir)
    return show_gift_attribution(sources.shows, sources.gifts)


def query_show_format_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gift income per hour for each show format."""
    sources = Sources.parquet(spark, data_dir)
    return show_format_yield(sources.shows, sources.games, sources.gifts)

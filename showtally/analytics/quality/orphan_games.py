"""Orphan games: counted in the report but not contained in any show."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.copies import collapse_duplicates, expand_duplicates
from showtally.operators.frames import union_by_name
from showtally.operators.running import aggregate_as_of
from showtally.sources.inputs import Sources
from showtally.sources.schemas import GAMES


def find_orphan_games(games: DataFrame, shows: DataFrame) -> DataFrame:
    """Return games not contained in any show in their room, with the most likely ``reason``.

    Games are classified using two as-of aggregates over shows started at or before the game's
    start: the latest close time, and the latest start time among unclosed shows.
    """
    show_starts = shows.select(
        F.col("rid").alias("room_id"),
        F.col("start_time").alias("game_start"),
        F.col("close_time").alias("on_air_until"),
        F.when(F.col("close_time").isNull(), F.col("start_time")).alias(
            "unclosed_since"
        ),
    )
    distinct_games = collapse_duplicates(games, *GAMES.types)
    is_incomplete = F.isnull("room_id") | F.isnull("game_start") | F.isnull("game_end")
    aggs = {"on_air_until": F.max, "unclosed_since": F.max}
    reason = (
        F.when(F.col("on_air_until") >= F.col("game_start"), "overrun")
        .when(F.to_date("unclosed_since") == F.to_date("game_start"), "show_unclosed")
        .otherwise("off_air")
    )
    unmatched_games = aggregate_as_of(
        distinct_games.filter(~is_incomplete),
        show_starts,
        ["room_id"],
        "game_start",
        aggs,
    ).filter(F.isnull("on_air_until") | (F.col("on_air_until") < F.col("game_end")))
    orphans = union_by_name(
        distinct_games.filter(is_incomplete).withColumn("reason", F.lit("incomplete")),
        unmatched_games.withColumn("reason", reason),
    )
    return expand_duplicates(orphans, *GAMES.types, "reason")


def query_orphan_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that do not match any show, with the reason for each."""
    sources = Sources.parquet(spark, data_dir)
    return find_orphan_games(sources.games, sources.shows)

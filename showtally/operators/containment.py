"""Interval containment between shows and games, without a per-room cross join.

A show contains a game in the same room if the game starts at or after the show's start and ends at
or before its close. Nulls never match, and either interval may be reversed (end before start).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.times import (
    MICROSECOND,
    MINUTE,
    grid_cells_at,
    grid_cells_between,
    wall_clock_seconds,
    interval_lit,
)
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.running import aggregate_as_of

SHOW_BOUNDS = ("rid", "start_time", "close_time")

# Cell widths of the nested grids as log2(seconds), from about a minute to about 35,000 years.
_GRID_BITS = (6, 8, 10, 12, 14, 17, 20, 24, 40)


def select_game_bounds(games: DataFrame) -> DataFrame:
    """Select games with a non-null room, start and end, aliasing the room to the join key ``rid``."""
    valid_games = filter_not_null(games, "room_id", "game_start", "game_end")
    return valid_games.select(F.col("room_id").alias("rid"), "game_start", "game_end")


def filter_games_to_show_range(shows: DataFrame, games: DataFrame) -> DataFrame:
    """Keep games between the earliest show start and the latest show close.

    Both bounds are pushed down to the scan.
    """
    min_start = shows.agg(F.min("start_time"))
    max_close = shows.agg(F.max("close_time"))
    return games.filter(
        (F.col("game_start") >= min_start.scalar())
        & (F.col("game_end") <= max_close.scalar())
    )


def with_has_game(shows: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``has_game`` to the distinct ``shows`` that have a non-null room and start time.

    A show contains a game if and only if, among games starting at or after the show's start, the
    earliest end is at or before the show's close.
    """
    game_starts = select_game_bounds(games).withColumnRenamed(
        "game_start", "start_time"
    )
    has_game = F.coalesce(F.col("game_end") <= F.col("close_time"), F.lit(False))
    return (
        aggregate_as_of(
            shows, game_starts, ["rid"], "start_time", {"game_end": F.min}, ahead=True
        )
        .withColumn("has_game", has_game)
        .drop("game_end")
    )


def first_games(shows: DataFrame, games: DataFrame) -> DataFrame:
    """Return ``first_game_start`` for each distinct show interval that contains a game.

    The result lies between the starts of the next game to start and the next game to end. The
    former is usually contained in the show. Otherwise, a join on grid cells searches only the games
    that start between the two.
    """
    games = select_game_bounds(games)
    game_events = games.select(
        "rid",
        F.col("game_start").alias("start_time"),
        F.struct("game_start", "game_end").alias("starts_next"),
        F.struct("game_end", "game_start").alias("ends_next"),
    )
    intervals = filter_not_null(shows, *SHOW_BOUNDS).select(*SHOW_BOUNDS)
    aggs = {"starts_next": F.min, "ends_next": F.min}
    matched = aggregate_as_of(
        intervals, game_events, ["rid"], "start_time", aggs, ahead=True
    ).filter(F.col("ends_next.game_end") <= F.col("close_time"))
    is_next_contained = F.col("starts_next.game_end") <= F.col("close_time")
    cells = grid_cells_between("starts_next.game_start", "ends_next.game_start", MINUTE)
    shortest_games = games.groupBy("rid", "game_start").agg(
        F.min("game_end").alias("game_end")
    )
    games_by_cell = shortest_games.withColumn(
        "cell", F.explode(grid_cells_at("game_start", MINUTE))
    )
    fallback_matches = (
        matched.filter(~is_next_contained)
        .select(*SHOW_BOUNDS, F.explode(cells).alias("cell"))
        .join(games_by_cell, ["rid", "cell"])
        .filter(_is_game_contained())
        .groupBy(*SHOW_BOUNDS)
        .agg(F.min("game_start").alias("game_start"))
    )
    direct_matches = matched.filter(is_next_contained).select(
        *SHOW_BOUNDS, "starts_next.game_start"
    )
    return direct_matches.unionByName(fallback_matches).withColumnRenamed(
        "game_start", "first_game_start"
    )


def count_contained_games(shows: DataFrame, games: DataFrame) -> DataFrame:
    """Count the ``games`` contained in each distinct show interval, including duplicate games.

    The count is the difference of two running counts: games ended by the close minus games started
    before the start. This undercounts by one for each game that spans the whole show, so those are
    added back. A reversed show contains only reversed games that span it, which the same join finds.
    """
    intervals = filter_not_null(shows, *SHOW_BOUNDS).select(*SHOW_BOUNDS)
    games = select_game_bounds(games)
    is_forward = F.col("start_time") <= F.col("close_time")
    spans_show = (F.col("game_start") < F.col("start_time")) & (
        F.col("game_end") > F.col("close_time")
    )
    spanning_games = _join_long_game_candidates(intervals.distinct(), games).filter(
        F.when(is_forward, spans_show).otherwise(_is_game_contained())
    )
    partial_counts = union_by_name(
        _count_ended_minus_started(intervals.filter(is_forward), games), spanning_games
    )
    return partial_counts.groupBy(*SHOW_BOUNDS).agg(
        F.coalesce(F.sum("games"), F.lit(0)).alias("games")
    )


def _is_game_contained() -> Column:
    return (F.col("game_start") >= F.col("start_time")) & (
        F.col("game_end") <= F.col("close_time")
    )


def _count_ended_minus_started(intervals: DataFrame, games: DataFrame) -> DataFrame:
    probe_times = F.array(F.col("start_time") - interval_lit(MICROSECOND), "close_time")
    probes = intervals.withColumn("at", F.explode(probe_times))
    events = games.select(
        "rid", F.posexplode(F.array("game_start", "game_end")).alias("ended", "at")
    ).withColumn("begun", 1 - F.col("ended"))
    signed_count = F.when(F.col("at") == F.col("close_time"), F.col("ended")).otherwise(
        -F.col("begun")
    )
    running_counts = aggregate_as_of(
        probes, events, ["rid"], "at", {"begun": F.sum, "ended": F.sum}
    )
    return running_counts.select(*SHOW_BOUNDS, signed_count.alias("games"))


def _join_long_game_candidates(intervals: DataFrame, games: DataFrame) -> DataFrame:
    """Join each show to the games near its start that have a similar or longer duration.

    Each game is indexed in the finest grid whose cell width is at least its duration, so it covers
    at most two cells. Each show probes one cell per sufficiently wide grid, which skips short games.
    """

    def duration_seconds(start_col: str, end_col: str) -> Column:
        return F.abs(wall_clock_seconds(end_col) - wall_clock_seconds(start_col))

    def cell_index(time_col: str) -> Column:
        return F.floor(wall_clock_seconds(time_col) / F.col("width"))

    widths = [2**bits for bits in _GRID_BITS]
    finest_width = F.coalesce(
        *(F.when(F.col("length") <= width, width) for width in widths)
    )
    games_by_cell = (
        games.groupBy("rid", "game_start", "game_end")
        .agg(F.count("*").alias("games"))
        .withColumn("length", duration_seconds("game_start", "game_end"))
        .withColumn("width", finest_width)
        .withColumn(
            "cell",
            F.explode(F.sequence(cell_index("game_start"), cell_index("game_end"))),
        )
    )
    shows_by_cell = (
        intervals.withColumn("width", F.explode(F.lit(widths)))
        .filter(F.col("width") >= duration_seconds("start_time", "close_time"))
        .withColumn("cell", cell_index("start_time"))
    )
    return shows_by_cell.join(games_by_cell, ["rid", "width", "cell"])

"""Compute when rooms are on air and which show takes precedence when shows overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    grid_cells_at,
    grid_cells_between,
    day_start,
    timestamp_lit,
    slot,
    interval_lit,
)
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.running import aggregate_as_of

# Explode a show's hours in chunks of this size to bound array length for extremely long shows.
_HOURS_PER_RUN = 1024


def split_whole_days(shows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``day`` strictly between a show's first and last, and the remaining intervals."""
    shows = filter_not_null(shows, "rid", "start_time", "close_time")
    second_day = F.date_add(F.to_date("start_time"), 1)
    last_day = F.to_date("close_time")
    whole_days = F.explode(
        F.when(second_day < last_day, F.sequence(second_day, F.date_sub(last_day, 1)))
    )
    head = F.struct("start_time", day_start(second_day).alias("close_time"))
    tail = F.struct(day_start(last_day).alias("start_time"), "close_time")
    unsplit = F.array(F.struct("start_time", "close_time"))
    remaining_intervals = F.inline(
        F.when(second_day < last_day, F.array(head, tail)).otherwise(unsplit)
    )
    return shows.select("rid", whole_days.alias("day")), shows.select(
        "rid", remaining_intervals
    )


def get_on_air_transitions(shows: DataFrame) -> DataFrame:
    """Return the timestamps (``at``) when a room goes on air (``change`` 1) or off air (-1).

    Shows are half-open intervals [start, close), and overlapping or adjacent shows are merged.
    They are first split at hour boundaries: a room goes on and off air within each ``hour_start``,
    so each of its hours can be processed by a separate task.
    """
    first_hour = slot("start_time", HOUR)
    last_hour = slot("close_time", HOUR)
    hours = F.sequence("run", F.least(F.col("run") + _HOURS_PER_RUN - 1, last_hour))
    show_hours = (
        filter_not_null(shows, "rid")
        .filter(F.col("close_time") > F.col("start_time"))
        .withColumn(
            "run", F.explode(F.sequence(first_hour, last_hour, F.lit(_HOURS_PER_RUN)))
        )
        .withColumn("hour", F.explode(hours))
        .withColumn(
            "hour_start", timestamp_lit(EPOCH) + F.col("hour") * interval_lit(HOUR)
        )
    )
    bounds = F.array(
        F.greatest("start_time", "hour_start"),
        F.least("close_time", F.col("hour_start") + interval_lit(HOUR)),
    )
    deltas = (
        show_hours.select(
            "rid", "hour_start", F.posexplode(bounds).alias("is_end", "at")
        )
        .groupBy("rid", "hour_start", "at")
        .agg(F.sum(1 - 2 * F.col("is_end")).alias("step"))
    )
    open_shows = F.sum("step").over(
        Window.partitionBy("rid", "hour_start").orderBy("at")
    )
    change = (open_shows > 0).cast("long") - (open_shows > F.col("step")).cast("long")
    return deltas.select("rid", "hour_start", "at", change.alias("change")).filter(
        "change != 0"
    )


def build_front_show_timeline(shows: DataFrame) -> DataFrame:
    """Build each room's timeline of the ``front`` show, the latest-starting show that is active.

    ``shows`` must be unique by room and start time, and are closed intervals [start, close]. Each
    output row is valid from ``at`` until the room's next row; ``front`` is the show's start time,
    or null when the room is off air.

    The front show changes only at a start or just after a close. After a close, an as-of lookup
    usually resolves it to the most recently started show or none. A range join on that hour's shows
    is needed only when that show has ended while an earlier one is still active.
    """
    shows = shows.filter(F.col("close_time") >= F.col("start_time"))
    starts = shows.select(
        "rid",
        F.col("start_time").alias("at"),
        F.struct("start_time", "close_time").alias("latest"),
        F.col("close_time").alias("on_air_until"),
    )
    closes = shows.select(
        "rid", (F.col("close_time") + interval_lit(MICROSECOND)).alias("at")
    )
    after_close = aggregate_as_of(
        closes, starts, ["rid"], "at", {"latest": F.max, "on_air_until": F.max}
    )
    is_latest_active = F.col("latest.close_time") >= F.col("at")
    needs_range_join = ~is_latest_active & (F.col("on_air_until") >= F.col("at"))
    binned_shows = shows.withColumn(
        "cell", F.explode(grid_cells_between("start_time", "close_time", HOUR))
    )
    resolved_by_join = (
        after_close.filter(needs_range_join)
        .withColumn("cell", F.explode(grid_cells_at("at", HOUR)))
        .join(binned_shows, ["rid", "cell"])
        .filter(F.col("at").between(F.col("start_time"), F.col("close_time")))
        .groupBy("rid", "at")
        .agg(F.max("start_time").alias("front"))
    )
    resolved_as_of = after_close.filter(~needs_range_join).select(
        "rid", "at", F.when(is_latest_active, F.col("latest.start_time")).alias("front")
    )
    return union_by_name(
        starts.select("rid", "at", F.col("at").alias("front")),
        resolved_as_of,
        resolved_by_join,
    )

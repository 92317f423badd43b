"""Funnel steps that must be completed in order before a deadline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.times import DAY, slot, time_buckets_between
from showtally.operators.frames import filter_not_null


def advance_funnel(
    entrants: DataFrame, events: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Advance each entrant's ``reached`` to its first event from ``reached`` through ``deadline``.

    Entrants without such an event are dropped. ``entrants`` must be unique on ``key``. Joining on
    key and day spreads a hot key across tasks and avoids matching its events on other days.
    """
    day_bucket = F.explode(time_buckets_between("reached", "deadline", DAY))
    event_times = (
        filter_not_null(events, key, time_col)
        .select(key, F.col(time_col).alias("_time"))
        .distinct()
    )
    return (
        entrants.withColumn("_day", day_bucket)
        .join(event_times.withColumn("_day", slot("_time", DAY)), [key, "_day"])
        .filter(F.col("_time").between(F.col("reached"), F.col("deadline")))
        .groupBy(*(name for name in entrants.columns if name != "reached"))
        .agg(F.min("_time").alias("reached"))
    )

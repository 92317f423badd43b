"""Host airtime and show concurrency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.times import (
    DAY,
    MICROSECOND,
    SECOND,
    day_start,
    seconds_between,
    slot,
)
from showtally.operators.airtime import get_on_air_transitions, split_whole_days
from showtally.operators.frames import union_by_name
from showtally.operators.running import with_running_aggregates
from showtally.operators.series import align_series
from showtally.sources.inputs import Sources
from showtally.workspace import materialize


def host_airtime(shows: DataFrame) -> DataFrame:
    """Compute airtime in microseconds and contiguous intervals (``stretches``) per room and day."""
    micros_into_day = (seconds_between(day_start("day"), "at") * 1_000_000).cast("long")
    whole_days, partial_days = split_whole_days(shows)
    transitions = (
        get_on_air_transitions(partial_days)
        # Off/on transitions at the same hour boundary cancel out, except at midnight.
        .groupBy("rid", F.to_date("hour_start").alias("day"), "at").agg(
            F.sum("change").alias("change")
        )
    )
    is_whole_day = F.count("whole") > 0
    micros = F.sum(-F.col("change") * micros_into_day)
    interval_count = F.count_if(F.col("change") > 0)
    return (
        union_by_name(transitions, whole_days.withColumn("whole", F.lit(True)))
        .groupBy("rid", "day")
        .agg(
            F.when(is_whole_day, DAY // MICROSECOND)
            .otherwise(micros)
            .alias("airtime_micros"),
            F.when(is_whole_day, 1).otherwise(interval_count).alias("stretches"),
        )
    )


def concurrent_shows(shows: DataFrame) -> DataFrame:
    """Compute distinct rooms on air, peak concurrency and the earliest peak time per hour."""
    transitions = materialize(get_on_air_transitions(shows))
    deltas = transitions.groupBy("hour_start", "at").agg(
        F.sum("change").alias("on_air")
    )
    concurrency = with_running_aggregates(
        deltas, ["hour_start"], "at", {"on_air": F.sum}, slot("at", 30 * SECOND)
    )
    peaks = concurrency.groupBy("hour_start").agg(
        F.max("on_air").alias("peak_rooms"),
        F.min_by("at", F.struct(-F.col("on_air"), "at")).alias("peak_time"),
    )
    room_counts = transitions.groupBy("hour_start").agg(
        F.count_distinct("rid").alias("rooms")
    )
    return align_series(room_counts, peaks, keys=["hour_start"])


def query_host_airtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily airtime per host, with overlaps merged and shows split at midnight."""
    return host_airtime(Sources.parquet(spark, data_dir).shows)


def query_concurrent_shows_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently live rooms per hour."""
    return concurrent_shows(Sources.parquet(spark, data_dir).shows)

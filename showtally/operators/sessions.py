"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.times import slot, interval_lit


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``run_start``, the start of the session containing each ``start`` to ``end`` interval.

    Inactivity longer than ``gap`` starts a new session. All of a key's intervals are sorted in one
    partition, so they should be pre-aggregated to a row count bounded by the time range.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.coalesce(
        F.col("start") > prev_max_end + interval_lit(gap), F.lit(True)
    )
    flagged_df = intervals.withColumn(
        "run_start", F.when(is_new_session, F.col("start"))
    )
    return flagged_df.withColumn("run_start", F.max("run_start").over(window))


def sessionize(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart into sessions, summing ``sum_cols``.

    Intervals that start in the same time bucket of width ``gap`` always share a session, so a plain
    aggregation merges them regardless of volume. Only the buckets are sorted per key.
    """
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = intervals.groupBy(*keys, slot("start", gap).alias("slot")).agg(*agg_exprs)
    sessions = (
        with_session_start(buckets, keys, gap)
        .groupBy(*keys, "run_start")
        .agg(*agg_exprs)
    )
    return sessions.drop("run_start")

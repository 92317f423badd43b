"""Brute-force login detection by IP address."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.times import (
    MINUTE,
    SECOND,
    wall_clock_seconds,
    slot,
    time_buckets_between,
    interval_lit,
)
from showtally.operators.frames import filter_not_null
from showtally.sources.inputs import Sources
from showtally.workspace import materialize

REFUSED_STATUSES = ("401", "403")
BURST_WINDOW = 10 * MINUTE
_WINDOWS_PER_BLOCK = 24


def get_login_failures(sources: Sources) -> DataFrame:
    """Return the IP address, timestamp and token of each failed login."""
    logins_df = filter_not_null(
        sources.requests_to(sources.settings.login_endpoint), "ip_addr"
    )
    return logins_df.filter(F.col("status").isin(*REFUSED_STATUSES)).select(
        "ip_addr", "ts", "token"
    )


def detect_failure_bursts(
    failures: DataFrame, threshold: int = 10, window: timedelta = BURST_WINDOW
) -> DataFrame:
    """Return the IP addresses with at least ``threshold`` failures in any sliding ``window``.

    Failures are counted per second, then partitioned by IP address and a time block of a few
    hours. Rows at the end of each block are replicated into the next, so that every window can be
    evaluated within a single partition.
    """
    failures = materialize(failures)
    block_width = _WINDOWS_PER_BLOCK * window
    blocks = time_buckets_between("ts", F.col("ts") + interval_lit(window), block_width)
    trailing_window = (
        Window.partitionBy("ip_addr", "block")
        .orderBy(wall_clock_seconds("ts"))
        .rangeBetween(1 - window // SECOND, 0)
    )
    alerts_df = (
        failures.groupBy("ip_addr", "ts")
        .count()
        .withColumn("block", F.explode(blocks))
        .withColumn("load", F.sum("count").over(trailing_window))
        .filter(
            (F.col("block") == slot("ts", block_width)) & (F.col("load") >= threshold)
        )
        .groupBy("ip_addr")
        .agg(F.min("ts").alias("first_alert"), F.max("load").alias("peak_load"))
    )
    totals_df = failures.groupBy("ip_addr").agg(
        F.count("*").alias("failures"), F.count_distinct("token").alias("tokens")
    )
    return alerts_df.join(totals_df, "ip_addr")


def query_login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses with ten or more failed logins within ten minutes."""
    return detect_failure_bursts(get_login_failures(Sources.parquet(spark, data_dir)))

"""Rolling active users, DAU by device type and cumulative audience growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.metrics.accounts import label_devices
from showtally.operators.frames import union_by_name
from showtally.operators.series import (
    fill_calendar,
    count_new_and_active,
    cumulative_sum,
)
from showtally.sources.inputs import Sources

WINDOW_DAYS = {"wau": 7, "mau": 30}


def active_days(launches: DataFrame) -> DataFrame:
    """Return the distinct (identity, day) pairs with a launch."""
    return launches.select("identity", "day").distinct()


def rolling_active_users(launches: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1, 7 and 30-day windows for each calendar day.

    Each active day emits a +1 delta, then a -1 when the window expires or the identity is next
    active, whichever comes first. Summing the deltas avoids exploding each row into 30 windows.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("identity").orderBy("day"))
    gap_days = F.least(
        F.datediff(next_active_day, "day"), F.lit(max(WINDOW_DAYS.values()))
    )
    gap_counts = (
        active_days(launches)
        .withColumn("pause", gap_days)
        .groupBy("day", "pause")
        .count()
    )

    def build_delta(day: Column, **deltas: int) -> Column:
        delta_cols = (
            F.lit(deltas.get(name, 0)).alias(name) for name in ("dau", *WINDOW_DAYS)
        )
        return F.struct(day.alias("day"), *delta_cols)

    entry_delta = build_delta(F.col("day"), dau=1, wau=1, mau=1)
    exit_deltas = (
        build_delta(F.date_add("day", F.least("pause", F.lit(days))), **{name: -1})
        for name, days in WINDOW_DAYS.items()
    )
    daily_deltas = (
        gap_counts.select("count", F.inline(F.array(entry_delta, *exit_deltas)))
        .groupBy("day")
        .agg(
            *(
                F.sum(F.col(name) * F.col("count")).alias(name)
                for name in ("dau", *WINDOW_DAYS)
            )
        )
    )
    return (
        fill_calendar(daily_deltas)
        .fillna(0)
        .withColumns({name: cumulative_sum(name) for name in WINDOW_DAYS})
        .withColumn("still_to_come", F.sum("dau").over(Window.orderBy(F.desc("day"))))
        .filter(F.col("still_to_come") > 0)
        .select(
            "day", "dau", "wau", "mau", safe_divide("dau", "mau").alias("stickiness")
        )
    )


def dau_by_device_type(launches: DataFrame, devices: DataFrame) -> DataFrame:
    """Break down daily active users into humans, bots and devices with an unknown app."""
    labels = label_devices(devices).withColumn("identity", F.col("did").cast("string"))
    return (
        active_days(launches)
        .join(labels, "identity", "left")
        .groupBy("day")
        .agg(
            F.count("*").alias("dau"),
            F.count_if(~F.col("is_robot")).alias("human_dau"),
            F.count_if("is_robot").alias("robot_dau"),
            F.count_if(F.col("is_robot").isNull()).alias("unknown_dau"),
        )
    )


def cumulative_audience(sources: Sources) -> DataFrame:
    """Count new, active and cumulative members per population for each day in its date range."""
    populations = {
        "host": count_new_and_active(sources.shows, "rid", "start_time"),
        "sender": count_new_and_active(sources.gifts, "uuid", "send_time"),
        "payer": count_new_and_active(sources.payments, "uuid", "complete_time"),
        "device": count_new_and_active(sources.launches, "identity", "ts"),
    }
    daily_counts = union_by_name(
        *(df.withColumn("population", F.lit(name)) for name, df in populations.items())
    )
    filled = fill_calendar(daily_counts, ["population"]).fillna(0)
    return filled.withColumn(
        "total_members", cumulative_sum("new_members", ["population"])
    )


def query_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact DAU, WAU and MAU, plus stickiness (DAU/MAU)."""
    return rolling_active_users(Sources.parquet(spark, data_dir).launches)


def query_dau_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users split into humans, bots and unknown devices."""
    sources = Sources.parquet(spark, data_dir)
    return dau_by_device_type(sources.launches, sources.devices)


def query_cumulative_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily growth of hosts, gift senders, payers and devices."""
    return cumulative_audience(Sources.parquet(spark, data_dir))

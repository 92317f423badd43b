"""Sketch-based active and returning user counts, so new queries need not rescan the log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.times import week_start
from showtally.operators.series import fill_calendar
from showtally.sinks.parquet import DayPartitionedTable
from showtally.sources.inputs import Sources
from showtally.workspace import materialize, make_unique_path

DAILY_SKETCH_SCHEMA = "day date, sketch binary"
# 2^15 HyperLogLog registers: at most 32 KB, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# 2^15 theta sketch entries: at most about 500 KB, with a standard error of 0.6%.
_THETA_LG_NOM_ENTRIES = 15


def daily_sketches(launches: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active identities per day."""
    return launches.groupBy("day").agg(
        F.hll_sketch_agg("identity", _HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, rolling 7-day WAU, rolling 30-day MAU and all-time users for each day."""

    def estimate_distinct(start_offset: int) -> Column:
        window = Window.orderBy("day").rowsBetween(start_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return fill_calendar(sketches).select(
        "day",
        estimate_distinct(0).alias("dau"),
        estimate_distinct(-6).alias("wau"),
        estimate_distinct(-29).alias("mau"),
        estimate_distinct(Window.unboundedPreceding).alias("ever_active"),
    )


def build_weekly_sketches(launches: DataFrame) -> DataFrame:
    """Build one theta sketch of active identities per week. Theta sketches support intersection."""
    sketch = F.theta_sketch_agg("identity", _THETA_LG_NOM_ENTRIES)
    return launches.groupBy(week_start("day").alias("week")).agg(sketch.alias("sketch"))


def estimate_week_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of active users for each pair of weeks."""
    last_week = sketches.agg(F.max("week")).scalar()
    week_sequence = F.sequence("week", "last_week", F.expr("INTERVAL 7 DAYS"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "later_sketch", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "later_sketch")
    )
    return (
        sketches.withColumn("last_week", last_week)
        .withColumn("later_week", F.explode(week_sequence))
        .filter(F.col("later_week") > F.col("week"))
        .join(sketches.toDF("later_week", "later_sketch"), "later_week")
        .select(
            F.col("week").alias("first_week"),
            "later_week",
            union_size.alias("either_week"),
            F.least(intersection_size, union_size).alias("both_weeks"),
        )
    )


def query_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users from persisted daily sketches."""
    sketch_table = DayPartitionedTable(
        spark, make_unique_path(spark, "daily-sketches"), DAILY_SKETCH_SCHEMA
    )
    sketch_table.upsert(daily_sketches(Sources.parquet(spark, data_dir).launches))
    return estimate_active_users(sketch_table.read())


def query_approx_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of weeks from weekly sketches."""
    return estimate_week_overlaps(
        materialize(build_weekly_sketches(Sources.parquet(spark, data_dir).launches))
    )

"""Host retention cohorts and broadcasting streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.times import week_start
from showtally.operators.cohorts import build_retention_triangle
from showtally.operators.frames import filter_not_null
from showtally.operators.series import get_member_days
from showtally.sources.inputs import Sources


def host_retention_cohorts(shows: DataFrame, gifts: DataFrame) -> DataFrame:
    """Compute weekly retention of new hosts, segmented by whether they got a first-day gift."""
    gift_days = (
        filter_not_null(gifts, "compere_id", "send_time")
        .select(
            F.col("compere_id").alias("rid"), F.to_date("send_time").alias("first_day")
        )
        .distinct()
        .withColumn("gifted_first_day", F.lit(True))
    )
    active_weeks = (
        get_member_days(shows, "rid", "start_time")
        .select("rid", "first_day", week_start("day").alias("week"))
        .distinct()
        .join(gift_days, ["rid", "first_day"], "left")
        .fillna(False)
        .withColumn("cohort_week", week_start("first_day"))
    )
    triangle = build_retention_triangle(
        active_weeks, "cohort_week", "week", 7, ["gifted_first_day"]
    )
    return triangle.withColumnsRenamed({"age": "age_weeks", "size": "hosts"})


def host_streaks(shows: DataFrame) -> DataFrame:
    """Compute each host's longest and current streak of consecutive days with a show."""
    shows = filter_not_null(shows, "rid", "start_time")
    last_day = shows.agg(F.to_date(F.max("start_time"))).scalar()
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("rid").orderBy("day"))
    )
    return (
        get_member_days(shows, "rid", "start_time")
        .withColumn("streak", streak_key)
        .groupBy("rid", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
        .withColumn(
            "current", F.when(F.col("end") == last_day, F.col("days")).otherwise(0)
        )
        .groupBy("rid")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
            F.max("current").alias("current_streak"),
        )
    )


def query_host_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for weekly cohorts of new hosts, with and without a first-day gift."""
    sources = Sources.parquet(spark, data_dir)
    return host_retention_cohorts(sources.shows, sources.gifts)


def query_host_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's longest and current streak of broadcasting days."""
    return host_streaks(Sources.parquet(spark, data_dir).shows)

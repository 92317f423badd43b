"""Device retention cohorts and weekly growth accounting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.times import week_start
from showtally.operators.cohorts import build_retention_triangle
from showtally.operators.series import fill_calendar, get_member_days
from showtally.sources.inputs import Sources


def retention_cohorts(launches: DataFrame) -> DataFrame:
    """Compute day-N retention: devices active exactly N days after first launch, per cohort."""
    triangle = build_retention_triangle(
        get_member_days(launches, "identity", "ts"), "first_day", "day", 1
    )
    column_mapping = {
        "first_day": "cohort_day",
        "age": "age_days",
        "size": "cohort_size",
    }
    return triangle.withColumnsRenamed(column_mapping)


def weekly_growth_accounting(launches: DataFrame) -> DataFrame:
    """Count active, new, retained, resurrected and churned devices per calendar week."""
    prev_active_week = F.lag("week_start").over(
        Window.partitionBy("identity").orderBy("week_start")
    )
    weekly_counts = (
        launches.select("identity", week_start("day").alias("week_start"))
        .distinct()
        .withColumn("days_since", F.datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("days_since").isNull()).alias("new_users"),
            F.count_if(F.col("days_since") == 7).alias("retained_users"),
            F.count_if(F.col("days_since") > 7).alias("resurrected_users"),
        )
    )
    prev_active_users = F.lag("active_users", default=0).over(
        Window.orderBy("week_start")
    )
    filled = fill_calendar(weekly_counts, day="week_start", step=7).fillna(0)
    return filled.withColumn(
        "churned_users", prev_active_users - F.col("retained_users")
    )


def query_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention triangle for daily cohorts of new devices."""
    return retention_cohorts(Sources.parquet(spark, data_dir).launches)


def query_weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly active users with new, retained, resurrected and churned device counts."""
    return weekly_growth_accounting(Sources.parquet(spark, data_dir).launches)

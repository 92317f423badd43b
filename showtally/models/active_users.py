"""Forecast hourly active users one week ahead as weekday level x trend x hourly share.

Only the distinct user count is distributed. The model itself runs on one row per observed hour.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.functions.times import (
    DAY,
    HOUR,
    WEEK,
    day_end,
    hour_start,
    day_start,
    interval_lit,
)
from showtally.operators.series import align_series, build_calendar, date_range
from showtally.sources.inputs import Sources
from showtally.workspace import materialize

# Days more than this factor above or below their weekday's median are treated as anomalies,
# such as special events or outages.
_ANOMALY_THRESHOLD = 1.5


def hourly_active_users(launches: DataFrame, days: Collection[date]) -> DataFrame:
    """Count distinct users per hour as ``actual``, filling hours without launches with 0.

    The result covers ``days`` and every day with launches up to the last of them.
    """
    hourly_counts = materialize(
        launches.filter(F.col("ts") < day_end(max(days)))
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(F.count_distinct("identity").alias("actual"))
    )
    observed_days = hourly_counts.select(F.to_date("hour_start").alias("day"))
    hours = (
        observed_days.union(build_calendar(launches.sparkSession, days))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            (day_start("day") + F.col("hour") * interval_lit(HOUR)).alias("hour_start")
        )
    )
    return align_series(hours, hourly_counts, keys=["hour_start"]).fillna(0)


def forecast_active_users(launches: DataFrame, cutoff: date) -> DataFrame:
    """Return the forecast, actual and previous-week values for the 168 hours from the cutoff."""
    day = F.to_date("hour_start")
    day_window = Window.partitionBy(day)
    weekday_window = Window.partitionBy(F.weekday("hour_start"))
    hour_window = Window.partitionBy(F.hour("hour_start"))
    global_window = Window.partitionBy()

    def mask_anomalies(value: Column) -> Column:
        return F.when(
            safe_divide("volume", "median").between(
                1 / _ANOMALY_THRESHOLD, _ANOMALY_THRESHOLD
            ),
            value,
        )

    historical_users = F.when((day < cutoff) & (F.col("actual") > 0), F.col("actual"))
    day_offset = F.datediff(day, F.lit(cutoff))
    trend = F.regr_slope(
        mask_anomalies(safe_divide("volume", "level")), "days_on"
    ).over(global_window)
    hourly_share = safe_divide(
        F.sum(mask_anomalies(F.col("actual"))).over(hour_window),
        F.sum(mask_anomalies(F.col("volume"))).over(hour_window),
    )
    level = F.coalesce(
        F.avg(mask_anomalies(F.col("volume"))).over(weekday_window),
        F.avg("volume").over(global_window),
    )
    forecast = (
        F.col("level")
        * (1 + F.coalesce(trend * F.col("days_on"), F.lit(0)))
        * hourly_share
    )
    return (
        hourly_active_users(launches, date_range(cutoff - WEEK, cutoff + WEEK - DAY))
        .withColumn(
            "week_before",
            F.lag("actual", WEEK // HOUR).over(Window.orderBy("hour_start")),
        )
        .withColumn("volume", F.sum(historical_users).over(day_window))
        .withColumn("median", F.median("volume").over(weekday_window))
        .withColumn("level", level)
        .withColumn(
            "days_on",
            day_offset - F.avg(mask_anomalies(day_offset)).over(weekday_window),
        )
        .withColumn("forecast", F.round(F.greatest(forecast, F.lit(0.0)), 6))
        .filter(day >= cutoff)
        .select("hour_start", "actual", "week_before", "forecast")
    )


def query_active_users_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 11)
) -> DataFrame:
    """Return a one-week forecast of hourly active users alongside the actual counts."""
    return forecast_active_users(Sources.parquet(spark, data_dir).launches, cutoff)

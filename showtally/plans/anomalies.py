"""Daily KPI anomaly detection against a trailing two-week window.

The baseline is a median and the spread a median absolute deviation (MAD), so one outlier, such as
a special event or an outage, does not mask the next.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE
from showtally.functions.tokens import is_device_identity
from showtally.operators.frames import union_by_name
from showtally.operators.series import group_by_day, fill_calendar
from showtally.settings import LAUNCH, VCY
from showtally.sources.inputs import Sources


def build_kpi_series(sources: Sources) -> DataFrame:
    """Return the daily ``actual`` value of four KPIs, filling gaps in each ``metric`` with 0."""

    def aggregate_metric(
        metric: str, by_day: GroupedData, agg_expr: Column
    ) -> DataFrame:
        return by_day.agg(agg_expr.cast(MONEY_TYPE).alias("actual")).withColumn(
            "metric", F.lit(metric)
        )

    vcy_gifts = sources.gifts.filter(F.col("money_type") == VCY)
    device_id = F.when(is_device_identity(), F.col("identity"))
    observed = union_by_name(
        aggregate_metric(
            "dau",
            sources.auth_events(LAUNCH).groupBy("day"),
            F.count_distinct(device_id),
        ),
        aggregate_metric(
            "shows", group_by_day(sources.shows, "start_time"), F.count("*")
        ),
        aggregate_metric(
            "vcy_received", group_by_day(vcy_gifts, "send_time"), F.sum("t_price")
        ),
        aggregate_metric(
            "recharged_amount",
            group_by_day(sources.payments, "complete_time"),
            F.sum("money"),
        ),
    )
    return fill_calendar(observed, ["metric"]).fillna(0)


def _median(values: Column, size: int) -> Column:
    # The baseline and spread each halve a sum, so two extra decimal places avoid any rounding.
    sorted_values = F.sort_array(values)
    return (
        (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) * F.expr("0.5")
    ).cast("decimal(32,4)")


def flag_anomalies(
    series: DataFrame, window_days: int = 14, tolerance: int = 5
) -> DataFrame:
    """Flag values more than ``tolerance`` MADs from the median of the preceding ``window_days``."""
    trailing_window = (
        Window.partitionBy("metric").orderBy("day").rowsBetween(-window_days, -1)
    )
    abs_deviations = F.transform(
        "history", lambda value: F.abs(value - F.col("baseline"))
    )
    is_anomaly = F.abs(F.col("actual") - F.col("baseline")) > tolerance * F.col(
        "spread"
    )
    return (
        series.withColumn("history", F.collect_list("actual").over(trailing_window))
        .filter(F.size("history") == window_days)
        .withColumn("baseline", _median(F.col("history"), window_days))
        .withColumn("spread", _median(abs_deviations, window_days))
        .select(
            "metric",
            "day",
            "actual",
            F.col("baseline").cast("double"),
            F.col("spread").cast("double"),
            is_anomaly.alias("is_anomaly"),
        )
    )


def query_kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in active users, shows, gift value and revenue against the prior two weeks."""
    return flag_anomalies(build_kpi_series(Sources.parquet(spark, data_dir)))

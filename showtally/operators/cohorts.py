"""Cohort retention triangles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide


def build_retention_triangle(
    activity: DataFrame,
    cohort_col: str,
    period_col: str,
    period_days: int,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Compute each cohort's retention rate at every ``age``, up to the last period in the data.

    ``activity`` has one row per member and active period (``period_col``) of ``period_days`` days,
    and ``cohort_col`` holds the member's first period. After the initial aggregation, only the
    counts per cohort and period are shuffled.
    """
    group_cols = [cohort_col, *split_by]
    cohort_window = Window.partitionBy(*group_cols).orderBy(period_col)
    end_date = F.date_add(F.max(period_col).over(Window.partitionBy()), period_days)
    period_counts = (
        activity.groupBy(*group_cols, period_col)
        .count()
        .select(
            *group_cols,
            "count",
            F.first("count").over(cohort_window).alias("size"),
            (F.datediff(period_col, cohort_col) / period_days)
            .cast("int")
            .alias("own_age"),
            (
                F.datediff(
                    F.coalesce(F.lead(period_col).over(cohort_window), end_date),
                    cohort_col,
                )
                / period_days
            )
            .cast("int")
            .alias("next_age"),
        )
    )
    retained = F.when(F.col("age") == F.col("own_age"), F.col("count")).otherwise(0)
    return (
        period_counts.withColumn(
            "age", F.explode(F.sequence("own_age", F.col("next_age") - 1))
        )
        .select(*group_cols, "age", "size", retained.alias("retained"))
        .withColumn("retention", safe_divide("retained", "size"))
    )

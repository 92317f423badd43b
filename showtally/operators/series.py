"""Daily time series: filtering by date, aligning metrics and filling missing days.

A series has one row per day, so its size is bounded by the date range regardless of data volume.
It is therefore safe to sort in a single window partition.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.columns import ColumnLike, as_column
from showtally.functions.times import DAY, day_end, timestamp_lit
from showtally.operators.frames import filter_not_null, union_by_name


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"the last day {last_day} is before the first day {first_day}")
    return [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]


def build_calendar(spark: SparkSession, days: Collection[date]) -> DataFrame:
    """Build a DataFrame with a single ``day`` column and one row per distinct date in ``days``."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(set(days)))
    return spark.sql(f"SELECT explode(CAST(array({literals}) AS array<date>)) AS day")


def collect_distinct_days(df: DataFrame, time_col: str = "day") -> list[date]:
    """Collect the distinct dates in ``time_col`` as a sorted list."""
    days = filter_not_null(df, time_col).select(F.to_date(time_col)).distinct()
    return sorted(day for (day,) in days.collect())


def on_days(df: DataFrame, time_col: str, days: Collection[date]) -> DataFrame:
    """Keep the rows whose ``time_col`` falls on one of ``days``.

    The range predicate uses the raw column so it can be pushed down to Parquet and JDBC scans. If
    there is a ``day`` column, as in partitioned tables, it is also filtered for partition pruning.
    """
    if not days:
        return df.limit(0)
    first_day, last_day = min(days), max(days)
    df = df.filter(
        (F.col(time_col) >= timestamp_lit(first_day))
        & (F.col(time_col) < day_end(last_day))
    )
    day = F.to_date(time_col)
    if "day" in df.columns:
        day = F.col("day")
        df = df.filter(day.between(first_day, last_day))
    has_gaps = len(set(days)) <= (last_day - first_day).days
    return df.filter(day.isin(list(days))) if has_gaps else df


def group_by_day(df: DataFrame, time_col: ColumnLike, *keys: ColumnLike) -> GroupedData:
    """Group by the ``day`` of ``time_col`` and any additional keys, dropping null timestamps."""
    return df.filter(as_column(time_col).isNotNull()).groupBy(
        F.to_date(time_col).alias("day"), *keys
    )


def align_series(*series: DataFrame, keys: Sequence[str] = ("day",)) -> DataFrame:
    """Full outer join DataFrames that are each unique on ``keys``, using a single shuffle."""
    combined_df = union_by_name(*series)
    value_cols = [name for name in combined_df.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def fill_calendar(
    series: DataFrame, keys: Sequence[str] = (), day: str = "day", step: int = 1
) -> DataFrame:
    """Add rows with null values for the missing days between each key's first and last day."""
    next_day = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    fill_end = F.coalesce(F.date_sub(next_day, step), F.col(day))
    days = F.sequence(F.col(day), F.col("until"), F.expr(f"INTERVAL {step} DAYS"))
    value_cols = [name for name in series.columns if name not in (*keys, day)]
    return (
        series.withColumn("until", fill_end)
        .select(*keys, F.posexplode(days).alias("position", day), *value_cols)
        .select(
            *keys,
            day,
            *(F.when(F.col("position") == 0, F.col(c)).alias(c) for c in value_cols),
        )
    )


def cumulative_sum(
    value_col: ColumnLike, keys: Sequence[str] = (), day: str = "day"
) -> Column:
    """Return the running total through each day, or 0 before the first non-null value."""
    return F.coalesce(
        F.sum(value_col).over(Window.partitionBy(*keys).orderBy(day)), F.lit(0)
    )


def get_member_days(df: DataFrame, member_col: str, time_col: str) -> DataFrame:
    """Return one row per member and active ``day``, with the member's ``first_day``."""
    member_days = (
        filter_not_null(df, member_col, time_col)
        .select(member_col, F.to_date(time_col).alias("day"))
        .distinct()
    )
    return member_days.withColumn(
        "first_day", F.min("day").over(Window.partitionBy(member_col))
    )


def count_new_and_active(df: DataFrame, member_col: str, time_col: str) -> DataFrame:
    """Count the distinct new and active members per day.

    The cumulative sum of ``new_members`` gives the running distinct count without a self-join.
    """
    return (
        get_member_days(df, member_col, time_col)
        .groupBy("day")
        .agg(
            F.count_if(F.col("day") == F.col("first_day")).alias("new_members"),
            F.count("*").alias("active_members"),
        )
    )

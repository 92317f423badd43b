"""Point-in-time features built from tables with one row per entity and day.

Models train on the same features at every earlier cutoff whose labels are known by the prediction
cutoff. All cutoffs are computed in a single aggregation.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.columns import ColumnLike, as_column
from showtally.functions.times import DAY, WEEK
from showtally.operators.series import collect_distinct_days
from showtally.workspace import materialize


def get_training_cutoffs(
    days: Collection[date], cutoff: date, horizon: timedelta
) -> list[date]:
    """Return the weekly cutoffs whose ``horizon`` ends by ``cutoff``, given the ``days`` with data.

    A cutoff needs data both before it and within its horizon. Empty periods are treated as missing
    data rather than outcomes, so an outlier date in 1970 does not add decades of empty weeks.
    """
    offsets = range(horizon // DAY)
    first_day = min(days, default=cutoff)
    candidates = {
        day - n * DAY for day in days for n in offsets if (day - first_day).days > n
    }
    return sorted(
        c for c in candidates if cutoff - c >= horizon and not (cutoff - c) % WEEK
    )


def expand_by_cutoff(
    daily_df: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Replicate rows for ``cutoff`` and each training cutoff, dropping those past its horizon.

    ``days_ago`` is 1 on the day before a row's ``cutoff`` and 0 on the cutoff day itself.
    """
    daily_df = materialize(daily_df)
    cutoffs = [
        *get_training_cutoffs(collect_distinct_days(daily_df), cutoff, horizon),
        cutoff,
    ]
    return (
        daily_df.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("days_ago", F.datediff("cutoff", "day"))
        .filter(F.col("days_ago") > -(horizon // DAY))
    )


def before(value: ColumnLike, lookback: timedelta | None = None) -> Column:
    """Return ``value`` on days before the cutoff (within ``lookback``, if given), else null."""
    days_ago = F.col("days_ago")
    return F.when(
        days_ago.between(1, lookback // DAY) if lookback else days_ago > 0,
        as_column(value),
    )


def after(value: ColumnLike, horizon: timedelta) -> Column:
    """Return ``value`` within the ``horizon`` from the cutoff, else null. Use only for labels."""
    return F.when(F.col("days_ago").between(1 - horizon // DAY, 0), as_column(value))


def decayed_sum(value: ColumnLike, days: float) -> Column:
    """Sum the values before the cutoff, decaying each exponentially to 1/e over ``days`` days."""
    return F.coalesce(
        F.sum(before(value) * F.exp(-F.col("days_ago") / days)), F.lit(0.0)
    )


def assemble_features(*features: ColumnLike) -> Column:
    """Build the ``features`` array column used as model input, replacing nulls with 0."""
    numeric_cols = (
        F.coalesce(as_column(value).cast("double"), F.lit(0.0)) for value in features
    )
    return F.array(*numeric_cols).alias("features")

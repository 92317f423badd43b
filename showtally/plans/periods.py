"""Weekly, monthly and all-time reports. Distinct counts cannot be rolled up from daily rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE
from showtally.functions.times import month_start, week_start
from showtally.functions.tokens import is_device_identity
from showtally.metrics.gifts import gift_value_columns
from showtally.operators.frames import conform_to_schema, filter_not_null
from showtally.operators.series import align_series
from showtally.settings import LAUNCH
from showtally.sources.inputs import Sources

PERIOD_SCHEMA = (
    "grain string, period_start date, shows bigint, active_hosts bigint, senders bigint,"
    f" vcy_received {MONEY_TYPE}, vfc_received {MONEY_TYPE}, payers bigint, recharged_amount {MONEY_TYPE},"
    " active_users bigint"
)


def _aggregate_by_period(
    rows: DataFrame, time: str, member_col: str, count: str, **sums: Column
) -> DataFrame:
    """Compute the distinct member count, named ``count``, and ``sums`` per week, month and all time.

    Rows are pre-aggregated by member, week and month, since unpivoting the grains triples them.
    """
    preaggregated_df = (
        filter_not_null(rows, time)
        .groupBy(
            member_col, week_start(time).alias("week"), month_start(time).alias("month")
        )
        .agg(
            F.min(F.to_date(time)).alias("first_day"),
            *(F.sum(value).alias(name) for name, value in sums.items()),
        )
        .withColumn("all", F.lit(None).cast("date"))
    )
    return (
        preaggregated_df.unpivot(
            [member_col, "first_day", *sums],
            ["week", "month", "all"],
            "grain",
            "period",
        )
        .groupBy("grain", "period")
        .agg(
            F.count_distinct(member_col).alias(count),
            F.min("first_day").alias(f"{count}_since"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def period_report(sources: Sources) -> DataFrame:
    """Build one row per active week and month, plus an all-time row from the first active day."""
    payment_sums = {"recharged_amount": F.col("money")}
    device_id = F.when(is_device_identity(), F.col("identity"))
    launches = sources.auth_events(LAUNCH).withColumn("device", device_id)
    periods = align_series(
        _aggregate_by_period(
            sources.shows, "start_time", "rid", "active_hosts", shows=F.lit(1)
        ),
        _aggregate_by_period(
            sources.gifts, "send_time", "uuid", "senders", **gift_value_columns()
        ),
        _aggregate_by_period(
            sources.payments, "complete_time", "uuid", "payers", **payment_sums
        ),
        _aggregate_by_period(launches, "ts", "device", "active_users"),
        keys=("grain", "period"),
    )
    first_day = F.least(*(name for name in periods.columns if name.endswith("_since")))
    report_df = periods.withColumn("period_start", F.coalesce("period", first_day))
    return conform_to_schema(report_df, PERIOD_SCHEMA).fillna(0)


def query_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shows, gifts, payments and exact distinct counts per week, month and all time."""
    return period_report(Sources.parquet(spark, data_dir))

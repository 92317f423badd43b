"""Conversion from registration to first top-up, and attribution of gifts to top-ups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE, total
from showtally.functions.times import (
    HOUR,
    MICROSECOND,
    WEEK,
    seconds_between,
    interval_lit,
)
from showtally.metrics.payments import filter_top_ups
from showtally.operators.copies import collapse_duplicates, expand_duplicates
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.funnels import advance_funnel
from showtally.operators.ranking import exact_median
from showtally.operators.running import with_running_aggregates
from showtally.operators.series import align_series, group_by_day
from showtally.settings import VCY
from showtally.sources.inputs import Sources
from showtally.workspace import materialize


def spend_funnel(
    accounts: DataFrame,
    payments: DataFrame,
    gifts: DataFrame,
    conversion_window: timedelta = WEEK,
) -> DataFrame:
    """Count accounts that top up and then send vcy within the window, by registration day."""
    registered = filter_not_null(accounts, "created_time").select(
        "uuid",
        "created_time",
        F.col("created_time").alias("reached"),
        (F.col("created_time") + interval_lit(conversion_window - MICROSECOND)).alias(
            "deadline"
        ),
    )
    paid = materialize(
        advance_funnel(registered, filter_top_ups(payments), "uuid", "complete_time")
    )
    gifted = advance_funnel(
        paid, gifts.filter(F.col("money_type") == VCY), "uuid", "send_time"
    )
    time_to_pay = paid.select(
        F.to_date("created_time").alias("day"),
        seconds_between("created_time", "reached").alias("seconds"),
    )
    steps = {"registered": registered, "paid": paid, "gifted": gifted}
    step_counts = (
        group_by_day(df, "created_time").agg(F.count("*").alias(step))
        for step, df in steps.items()
    )
    return (
        align_series(*step_counts, exact_median(time_to_pay, ["day"], "seconds"))
        .fillna(0, list(steps))
        .select(
            F.col("day").alias("created_day"),
            *steps,
            (F.col("median") / HOUR.total_seconds()).alias("median_hours_to_pay"),
        )
    )


def gifts_with_last_recharge(gifts: DataFrame, payments: DataFrame) -> DataFrame:
    """As-of join each vcy gift to its sender's latest top-up, with the vcy spent since then."""
    vcy_gifts = filter_not_null(gifts, "uuid", "send_time").filter(
        F.col("money_type") == VCY
    )
    gift_cols = ("uuid", "compere_id", "send_time", "t_price")
    recharges = (
        filter_top_ups(payments)
        .groupBy("uuid", F.col("complete_time").alias("recharge_time"))
        .agg(total("money").alias("recharge_amount"))
        .select(
            "uuid",
            F.col("recharge_time").alias("send_time"),
            F.struct("recharge_time", "recharge_amount").alias("latest"),
        )
    )
    timeline = union_by_name(collapse_duplicates(vcy_gifts, *gift_cols), recharges)
    gift_value = F.coalesce(F.col("t_price") * F.col("copies"), F.lit(0))
    gifts_with_recharge = materialize(
        with_running_aggregates(timeline, ["uuid"], "send_time", {"latest": F.max})
        .filter(F.col("copies").isNotNull())
        .select(
            *gift_cols,
            "copies",
            "latest.*",
            F.when(F.isnotnull("latest"), gift_value).alias("given"),
        )
    )
    running_spend = with_running_aggregates(
        gifts_with_recharge, ["uuid", "recharge_time"], "send_time", {"given": F.sum}
    )
    running_spend = running_spend.withColumn(
        "given_since", F.col("given").cast(MONEY_TYPE)
    )
    return expand_duplicates(
        running_spend, *gift_cols, "recharge_time", "recharge_amount", "given_since"
    )


def query_spend_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new accounts that pay and then send a gift in their first week."""
    sources = Sources.parquet(spark, data_dir)
    return spend_funnel(sources.accounts, sources.payments, sources.gifts)


def query_gift_last_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vcy gift with the sender's latest top-up and cumulative spend since then."""
    sources = Sources.parquet(spark, data_dir)
    return gifts_with_last_recharge(sources.gifts, sources.payments)

"""Revenue per user, by registration cohort and by device platform."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.functions.money import MONEY_TYPE, total
from showtally.functions.times import month_start, week_start
from showtally.metrics.auth import identity_counts
from showtally.metrics.payments import compute_recharge_metrics
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.salting import SaltedFrame
from showtally.operators.series import align_series, group_by_day
from showtally.settings import LAUNCH
from showtally.sources.inputs import Sources


def daily_monetization(launches: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute revenue per active user and per payer for each day with a launch or a payment."""
    first_payments = (
        filter_not_null(payments, "uuid")
        .groupBy("uuid")
        .agg(F.min("complete_time").alias("first_time"))
    )
    daily_metrics = align_series(
        identity_counts(launches),
        compute_recharge_metrics(payments).toDF("day", "payers", "revenue"),
        group_by_day(first_payments, "first_time").agg(
            F.count("*").alias("first_time_payers")
        ),
    )
    return daily_metrics.fillna(0).select(
        "day",
        "dau",
        "payers",
        "first_time_payers",
        "revenue",
        safe_divide("revenue", "dau").alias("revenue_per_active"),
        safe_divide("revenue", "payers").alias("revenue_per_payer"),
    )


def cohort_revenue(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute cumulative revenue per account by registration week and age in whole weeks."""
    registered = filter_not_null(accounts, "created_time").select(
        "uuid",
        F.to_date("created_time").alias("created_day"),
        week_start("created_time").alias("cohort_week"),
    )
    age_weeks = F.floor(F.datediff("day", "created_day") / 7).cast("int")
    revenue_by_age = (
        group_by_day(
            filter_not_null(payments, "uuid", "money"), "complete_time", "uuid"
        )
        .agg(F.sum("money").alias("money"))
        .join(registered, "uuid")
        .filter(F.col("day") >= F.col("created_day"))
        .groupBy("cohort_week", age_weeks.alias("age_weeks"))
        .agg(F.count_distinct("uuid").alias("payers"), total("money").alias("revenue"))
    )
    cohort_sizes = registered.groupBy("cohort_week").agg(F.count("*").alias("accounts"))
    # The cohort size row has a null age, so it sorts first in the window.
    cohort_window = Window.partitionBy("cohort_week").orderBy(
        F.asc_nulls_first("age_weeks")
    )
    ltv_curves = union_by_name(revenue_by_age, cohort_sizes).select(
        "cohort_week",
        "age_weeks",
        F.max("accounts").over(cohort_window).alias("accounts"),
        "payers",
        "revenue",
        F.sum("revenue")
        .over(cohort_window)
        .cast(MONEY_TYPE)
        .alias("cumulative_revenue"),
    )
    value_per_account = safe_divide("cumulative_revenue", "accounts")
    return filter_not_null(ltv_curves, "age_weeks").withColumn(
        "value_per_account", value_per_account
    )


def revenue_cube(
    payments: DataFrame, accounts: DataFrame, devices: DataFrame
) -> DataFrame:
    """Aggregate payments, payers and revenue by month, OS and channel, with all subtotals."""
    monthly_payments = (
        filter_not_null(payments, "complete_time")
        .groupBy("uuid", month_start("complete_time").alias("month_start"))
        .agg(F.count("*").alias("payments"), F.sum("money").alias("money"))
    )
    platforms = devices.groupBy("did").agg(
        F.min("os").alias("os"), F.min("channel").alias("channel")
    )
    account_devices = accounts.select("uuid", F.col("active_device").alias("did"))
    return (
        monthly_payments.join(
            SaltedFrame(account_devices, "did").join(platforms), "uuid", "left"
        )
        .fillna("unknown", ["os", "channel"])
        .cube("month_start", "os", "channel")
        .agg(
            F.sum("payments").alias("payments"),
            F.count_distinct("uuid").alias("payers"),
            total("money").alias("revenue"),
        )
    )


def query_monetization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per active user and per payer, with first-time payer counts."""
    sources = Sources.parquet(spark, data_dir)
    return daily_monetization(sources.auth_events(LAUNCH), sources.payments)


def query_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value (LTV) curves for weekly registration cohorts."""
    sources = Sources.parquet(spark, data_dir)
    return cohort_revenue(sources.accounts, sources.payments)


def query_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and payers for every combination of month, OS and install channel."""
    sources = Sources.parquet(spark, data_dir)
    return revenue_cube(sources.payments, sources.accounts, sources.devices)

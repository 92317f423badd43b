"""Account metrics: registrations and total users excluding robots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.frames import filter_not_null
from showtally.operators.series import group_by_day, cumulative_sum
from showtally.sources.inputs import Sources


def registrations(accounts: DataFrame) -> DataFrame:
    """Count the accounts created on each business day, including robots."""
    return group_by_day(accounts, "created_time").agg(
        F.count("*").alias("user_registered")
    )


def count_eligible_device_rows(devices: DataFrame) -> DataFrame:
    """Count each device's rows that have a known, non-robot app, as ``device_rows``."""
    eligible_devices = filter_not_null(devices, "did").filter(~F.col("is_robot"))
    return eligible_devices.groupBy("did").agg(F.count("*").alias("device_rows"))


def label_devices(devices: DataFrame) -> DataFrame:
    """Return one row per device with a known app, with ``is_robot`` set if any of its rows has it."""
    return (
        filter_not_null(devices, "did", "app_id")
        .groupBy("did")
        .agg(F.max("is_robot").alias("is_robot"))
    )


def _count_accounts_per_device(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy(F.col("active_device").alias("did")).agg(
        F.count("*").alias("accounts")
    )


def total_users(accounts: DataFrame, devices: DataFrame) -> DataFrame:
    """Count the pairs of an account and an eligible row of its active device, as a single row.

    Both sides are pre-aggregated per device and their counts multiplied, which avoids join fan-out
    on heavily shared devices.
    """
    pair_count = F.sum(F.col("accounts") * F.col("device_rows"))
    device_counts = _count_accounts_per_device(accounts).join(
        count_eligible_device_rows(devices), "did"
    )
    return device_counts.agg(F.coalesce(pair_count, F.lit(0)).alias("total_user"))


def compute_total_user_history(accounts: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the running user total for each day on which an eligible account was created.

    Eligibility is based on the current device snapshot. Accounts with a null creation time are
    included from the first day, so the final value matches the report.
    """
    daily_accounts = accounts.groupBy(
        F.col("active_device").alias("did"), F.to_date("created_time").alias("day")
    ).agg(F.count("*").alias("accounts"))
    series = (
        daily_accounts.join(count_eligible_device_rows(devices), "did")
        .groupBy("day")
        .agg(F.sum(F.col("accounts") * F.col("device_rows")).alias("new_users"))
    )
    return filter_not_null(
        series.withColumn("total_user", cumulative_sum("new_users")), "day"
    )


def count_accounts_by_app(accounts: DataFrame, devices: DataFrame) -> DataFrame:
    """Count account-device pairs by app and by why the user total includes or excludes them."""
    device_apps = devices.groupBy("did", "app_id", "is_robot").agg(
        F.count("*").alias("device_rows")
    )
    category = (
        F.when(F.col("device_rows").isNull(), "no_device")
        .when(F.col("app_id").isNull(), "no_app_id")
        .when(F.col("is_robot"), "robot")
        .otherwise("counted")
    )
    return (
        _count_accounts_per_device(accounts)
        .join(device_apps, "did", "left")
        .groupBy(category.alias("category"), "app_id")
        .agg(
            F.sum(F.col("accounts") * F.coalesce("device_rows", F.lit(1))).alias(
                "pairs"
            ),
            F.sum("accounts").alias("accounts"),
        )
    )


def query_registrations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of accounts created on each business day."""
    return registrations(Sources.parquet(spark, data_dir).accounts)


def query_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of accounts whose active device runs a known app other than a robot."""
    sources = Sources.parquet(spark, data_dir)
    return total_users(sources.accounts, sources.devices)


def query_total_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user total over time. A backfilled report only repeats the current value."""
    sources = Sources.parquet(spark, data_dir)
    return compute_total_user_history(sources.accounts, sources.devices)


def query_accounts_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the user total by app, along with the excluded robots and unmatched accounts."""
    sources = Sources.parquet(spark, data_dir)
    return count_accounts_by_app(sources.accounts, sources.devices)

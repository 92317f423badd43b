"""Build and store one profile per account from its registration, device, payments and gifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE, currency_totals, total
from showtally.metrics.accounts import label_devices
from showtally.operators.frames import conform_to_schema, filter_not_null
from showtally.operators.salting import SaltedFrame
from showtally.sinks.parquet import VersionedTable
from showtally.sources.inputs import Sources
from showtally.workspace import make_unique_path

PROFILE_SCHEMA = (
    f"uuid string, created_day date, is_robot boolean, payments bigint, paid_amount {MONEY_TYPE},"
    f" first_payment timestamp_ntz, gifts bigint, vcy_sent {MONEY_TYPE}, vfc_sent {MONEY_TYPE},"
    " hosts bigint, top_host bigint"
)
_ZERO_FILL_COLUMNS = (
    "payments",
    "paid_amount",
    "gifts",
    "vcy_sent",
    "vfc_sent",
    "hosts",
)


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    return (
        filter_not_null(payments, "uuid", "complete_time")
        .groupBy("uuid")
        .agg(
            F.count("*").alias("payments"),
            total("money").alias("paid_amount"),
            F.min("complete_time").alias("first_payment"),
        )
    )


def _aggregate_gifts(gifts: DataFrame) -> DataFrame:
    host_order = F.when(
        F.col("compere_id").isNotNull(), F.struct(-F.col("gifts"), "compere_id")
    )
    return (
        filter_not_null(gifts, "uuid", "send_time")
        .groupBy("uuid", "compere_id")
        .agg(F.count("*").alias("gifts"), *currency_totals("sent"))
        .groupBy("uuid")
        .agg(
            F.min_by("compere_id", host_order).alias("top_host"),
            F.count("compere_id").alias("hosts"),
            *(F.sum(name).alias(name) for name in ("gifts", "vcy_sent", "vfc_sent")),
        )
    )


def build_account_profiles(sources: Sources) -> DataFrame:
    """Return one row per account, pre-aggregating payments and gifts to keep joins one-to-one."""
    accounts = sources.accounts.select(
        "uuid",
        F.to_date("created_time").alias("created_day"),
        F.col("active_device").alias("did"),
    )
    profiles = (
        SaltedFrame(accounts, "did")
        .join(label_devices(sources.devices.filter("is_robot")), "left")
        .join(_aggregate_payments(sources.payments), "uuid", "left")
        .join(_aggregate_gifts(sources.gifts), "uuid", "left")
    )
    return (
        conform_to_schema(profiles, PROFILE_SCHEMA)
        .fillna(False)
        .fillna(0, _ZERO_FILL_COLUMNS)
    )


def query_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the profile table: each account's payment and gift totals and top host."""
    table = VersionedTable(spark, make_unique_path(spark, "profiles"))
    table.publish(build_account_profiles(Sources.parquet(spark, data_dir)))
    return table.read(PROFILE_SCHEMA)

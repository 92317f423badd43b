"""Payment metrics. Payments are called recharges in the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import total
from showtally.functions.times import HOUR, interval_lit
from showtally.operators.frames import filter_not_null
from showtally.operators.series import group_by_day, fill_calendar
from showtally.sources.inputs import Sources


def compute_recharge_metrics(payments: DataFrame, shift_hours: int = 0) -> DataFrame:
    """Compute daily payers and amount, including refunds, with times shifted by ``shift_hours``."""
    shifted_time = F.col("complete_time") + interval_lit(shift_hours * HOUR)
    return group_by_day(filter_not_null(payments, "complete_time"), shifted_time).agg(
        F.count_distinct("uuid").alias("user_recharged"),
        total("money").alias("recharged_amount"),
    )


def filter_top_ups(payments: DataFrame) -> DataFrame:
    """Filter to completed payments that credit an account, excluding refunds and zero amounts."""
    return filter_not_null(payments, "uuid", "complete_time").filter(F.col("money") > 0)


def query_recharge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's payers and amount for every calendar day, filling gaps with 0."""
    return fill_calendar(
        compute_recharge_metrics(Sources.parquet(spark, data_dir).payments)
    ).fillna(0)


def query_recharge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payers and amount using the history report's time shift, ordered by day."""
    sources = Sources.parquet(spark, data_dir)
    series = compute_recharge_metrics(
        sources.payments, sources.settings.history_payment_shift_hours
    )
    column_renames = {"user_recharged": "payers", "recharged_amount": "amount"}
    return series.withColumnsRenamed(column_renames).orderBy("day")

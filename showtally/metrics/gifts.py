"""Gift metrics. The presenter is the gift's sender, and the recipient is the host who receives it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE, price_in_currency
from showtally.operators.series import group_by_day, fill_calendar
from showtally.settings import VCY, VFC
from showtally.sources.inputs import Sources


def gift_value_columns() -> dict[str, Column]:
    """Return expressions for a gift's value in each currency, keyed by metric name."""
    return {
        "vcy_received": price_in_currency(VCY),
        "vfc_received": price_in_currency(VFC),
    }


def compute_gift_metrics(gifts: DataFrame) -> DataFrame:
    """Compute daily recipient and presenter counts across all currencies, and vcy and vfc totals.

    A total is null on days with no priced gift in that currency.
    """
    return group_by_day(gifts, "send_time").agg(
        F.count_distinct("compere_id").alias("recipient"),
        F.count_distinct("uuid").alias("presenter"),
        *(
            F.sum(value).cast(MONEY_TYPE).alias(name)
            for name, value in gift_value_columns().items()
        ),
    )


def filter_priced_vcy_gifts(gifts: DataFrame) -> DataFrame:
    """Filter to vcy gifts with a positive price, which make up a host's income."""
    return gifts.filter((F.col("money_type") == VCY) & (F.col("t_price") > 0))


def query_gift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipient and presenter counts and per-currency totals for each day with a gift."""
    series = compute_gift_metrics(Sources.parquet(spark, data_dir).gifts)
    return series.withColumnsRenamed({"vcy_received": "vcy", "vfc_received": "vfc"})


def query_gift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's four gift metrics for every calendar day, filling gaps with 0."""
    return fill_calendar(
        compute_gift_metrics(Sources.parquet(spark, data_dir).gifts)
    ).fillna(0)

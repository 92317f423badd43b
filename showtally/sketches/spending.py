"""Approximate quantiles of gift prices and payment amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.series import group_by_day
from showtally.settings import VCY, VFC
from showtally.sources.inputs import Sources

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalized rank error below 0.1%.
_SKETCH_SIZE = 4096


def estimate_spend_quantiles(gifts: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of gift prices per currency and of payment amounts.

    The sketch stores integer cents, so every quantile is exactly one of that day's values.
    """
    columns = ("series", "time", "value")
    priced_gifts = gifts.filter(F.col("money_type").isin(VCY, VFC))
    amounts = union_by_name(
        priced_gifts.select("money_type", "send_time", "t_price").toDF(*columns),
        payments.select(F.lit("payment"), "complete_time", "money").toDF(*columns),
    )
    cents = (F.col("value") * 100).cast("long")
    sketches = group_by_day(filter_not_null(amounts, "value"), "time", "series").agg(
        F.count("*").alias("value_count"),
        F.kll_sketch_agg_bigint(cents, _SKETCH_SIZE).alias("sketch"),
    )

    def estimate_quantile(rank: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (quantile_cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    quantiles = (
        estimate_quantile(rank).alias(name) for name, rank in QUANTILES.items()
    )
    return sketches.select("series", "day", "value_count", *quantiles)


def query_approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of gift prices and payment amounts."""
    sources = Sources.parquet(spark, data_dir)
    return estimate_spend_quantiles(sources.gifts, sources.payments)

"""Leaderboards of top hosts and each host's top fans by gift value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.functions.money import total
from showtally.metrics.gifts import filter_priced_vcy_gifts
from showtally.operators.frames import filter_not_null
from showtally.operators.ranking import top_k
from showtally.operators.series import group_by_day
from showtally.settings import VCY, VFC
from showtally.sources.inputs import Sources


def top_hosts(gifts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hosts by gift value per day and currency, breaking ties by lowest id."""
    priced_gifts = filter_not_null(gifts, "compere_id", "t_price").filter(
        F.col("money_type").isin(VCY, VFC)
    )
    host_totals = group_by_day(
        priced_gifts, "send_time", "money_type", "compere_id"
    ).agg(total("t_price").alias("received"), F.count_distinct("uuid").alias("senders"))
    ranked = top_k(
        host_totals, ["day", "money_type"], [F.desc("received"), "compere_id"], k
    )
    return ranked.select(
        "day", "money_type", "place", "compere_id", "received", "senders"
    )


def top_fans(gifts: DataFrame, k: int = 3) -> DataFrame:
    """Return each host's top ``k`` vcy senders, with their ``share`` of the host's income."""
    vcy_gifts = filter_not_null(filter_priced_vcy_gifts(gifts), "uuid", "compere_id")
    fan_totals = vcy_gifts.groupBy("compere_id", "uuid").agg(
        F.count("*").alias("gifts"), total("t_price").alias("given")
    )
    host_totals = vcy_gifts.groupBy("compere_id").agg(total("t_price").alias("income"))
    return (
        top_k(fan_totals, ["compere_id"], [F.desc("given"), "uuid"], k)
        .join(host_totals, "compere_id")
        .withColumn("share", safe_divide("given", "income"))
        .select("compere_id", "place", "uuid", "gifts", "given", "share")
    )


def query_top_hosts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten hosts in each currency."""
    return top_hosts(Sources.parquet(spark, data_dir).gifts)


def query_top_fans_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's top three senders and their share of the host's income."""
    return top_fans(Sources.parquet(spark, data_dir).gifts)

"""Concentration of gift value among senders and hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.functions.money import total
from showtally.functions.times import week_start
from showtally.metrics.gifts import filter_priced_vcy_gifts
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.ranking import rank_distinct_values
from showtally.sources.inputs import Sources

_ROLE_COLUMNS = {"sender": "uuid", "host": "compere_id"}


def gift_concentration(gifts: DataFrame) -> DataFrame:
    """Compute the weekly Gini coefficient and top 1% share of vcy for senders and for hosts.

    In the sum of pairwise differences, each total is added once per smaller total and subtracted
    once per larger total. The Gini coefficient can therefore use ranks instead of a self-join.
    """
    member_totals = union_by_name(
        *(
            filter_not_null(filter_priced_vcy_gifts(gifts), id_col, "send_time")
            .groupBy(week_start("send_time").alias("week_start"), id_col)
            .agg(total("t_price").alias("value"))
            .select("week_start", F.lit(role).alias("side"), "value")
            for role, id_col in _ROLE_COLUMNS.items()
        )
    )
    count_above = F.col("size") - F.col("below") - F.col("ties")
    top_percent_size = F.expr("(size + 99) DIV 100")
    count_in_top = F.greatest(F.lit(0), F.least("ties", top_percent_size - count_above))
    weighted_value = F.col("ties") * F.col("value")
    return (
        rank_distinct_values(member_totals, ["week_start", "side"], "value")
        .groupBy("week_start", "side")
        .agg(
            F.max("size").alias("members"),
            total(weighted_value).alias("total_value"),
            safe_divide(
                F.sum(count_in_top * F.col("value")), F.sum(weighted_value)
            ).alias("top_percent_share"),
            safe_divide(
                F.sum((F.col("below") - count_above) * weighted_value),
                F.sum(F.col("size") * weighted_value),
            ).alias("gini"),
        )
    )


def query_gift_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly gift value concentration for senders and for hosts."""
    return gift_concentration(Sources.parquet(spark, data_dir).gifts)

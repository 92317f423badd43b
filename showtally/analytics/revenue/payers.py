"""Payer scoring by recency, frequency and monetary value (RFM)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import MONEY_TYPE, total
from showtally.metrics.payments import filter_top_ups
from showtally.operators.ranking import rank_distinct_values
from showtally.sources.inputs import Sources
from showtally.workspace import materialize

RFM_COLUMNS = ("recency_days", "payments", "amount")


def payer_rfm_metrics(payments: DataFrame) -> DataFrame:
    """Compute each payer's top-up count, total and recency in days as of the last top-up date."""
    top_ups = filter_top_ups(payments)
    last_day = top_ups.agg(F.to_date(F.max("complete_time"))).scalar()
    return (
        top_ups.groupBy("uuid")
        .agg(
            F.to_date(F.max("complete_time")).alias("last_paid"),
            F.count("*").alias("payments"),
            total("money").alias("amount"),
        )
        .withColumn("recency_days", F.datediff(last_day, "last_paid"))
        .select("uuid", *RFM_COLUMNS)
    )


def rfm_scores(payments: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each metric from 1 to ``num_buckets`` by the share of payers ranked strictly lower.

    Exact ranks are only needed to find each score's threshold. The few thresholds are collected and
    compared with every payer, which avoids sorting or joining the payers.
    """
    payers = materialize(payer_rfm_metrics(payments))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("payments"),
        "m_score": F.col("amount"),
    }
    metric_values = payers.select(
        *(metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items())
    )
    thresholds = (
        rank_distinct_values(
            metric_values.unpivot([], None, "measure", "value"), ["measure"], "value"
        )
        .groupBy(
            "measure", F.expr(f"1 + {num_buckets} * below DIV size").alias("score")
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = (
            F.when(metrics[name] >= t.lowest, t.score)
            for t in thresholds
            if t.measure == name
        )
        return F.array_max(F.array(F.lit(1), *candidate_scores)).cast("int")

    return payers.withColumns({name: compute_score(name) for name in metrics})


def query_payer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's recency, frequency and monetary scores from 1 to 5."""
    return rfm_scores(Sources.parquet(spark, data_dir).payments)

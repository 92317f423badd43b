"""Predict which accounts will top up in the next two weeks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.times import WEEK
from showtally.metrics.payments import filter_top_ups
from showtally.models.features import (
    after,
    expand_by_cutoff,
    before,
    decayed_sum,
    assemble_features,
)
from showtally.models.training import (
    EvaluationResult,
    evaluate_classifier,
    fit_classifier,
)
from showtally.operators.frames import union_by_name
from showtally.operators.series import group_by_day
from showtally.sources.inputs import Sources
from showtally.workspace import materialize

HORIZON = 2 * WEEK


def build_payment_examples(sources: Sources, cutoff: date) -> DataFrame:
    """Build features and payment labels for accounts created before each cutoff."""
    daily_activity = union_by_name(
        sources.accounts.select(
            "uuid",
            F.to_date("created_time").alias("day"),
            F.lit(True).alias("is_created"),
        ),
        group_by_day(filter_top_ups(sources.payments), "complete_time", "uuid").agg(
            F.count("*").alias("payments"), F.sum("money").alias("money")
        ),
        group_by_day(sources.gifts, "send_time", "uuid").agg(
            F.count("*").alias("gifts")
        ),
    )
    decayed_features = {
        "paying_lately": decayed_sum("payments", days=7),
        "paying": decayed_sum("payments", days=21),
        "spending": decayed_sum("money", days=21),
        "giving_lately": decayed_sum(F.signum("gifts"), days=4),
        "giving": decayed_sum(F.signum("gifts"), days=14),
        "gift_volume": decayed_sum("gifts", days=14),
    }
    account_stats = (
        expand_by_cutoff(daily_activity, cutoff, HORIZON)
        .groupBy("uuid", "cutoff")
        .agg(
            F.max(F.when(F.col("is_created"), F.col("days_ago"))).alias("age"),
            F.coalesce(F.sum(before("payments", HORIZON)), F.lit(0)).alias(
                "recent_payments"
            ),
            (F.count(after("payments", HORIZON)) > 0).alias("paid"),
            *(feature.alias(name) for name, feature in decayed_features.items()),
        )
        .filter(F.col("age") > 0)
    )
    features = assemble_features(
        *map(F.log1p, ("recent_payments", *decayed_features)),
        F.col("paying") > 0,
        F.col("giving") > 0,
        F.exp(-F.col("age") / 7),
    )
    return account_stats.select("uuid", "cutoff", "recent_payments", "paid", features)


def predict_payments(sources: Sources, cutoff: date) -> EvaluationResult:
    """Train on earlier cutoffs, then predict and evaluate each account's top-up probability."""
    examples = materialize(build_payment_examples(sources, cutoff))
    predict = fit_classifier(examples.filter(F.col("cutoff") < cutoff), "paid")
    predictions = predict(examples.filter(F.col("cutoff") == cutoff)).select(
        "uuid", "recent_payments", "paid", F.col("prediction").alias("probability")
    )
    return EvaluationResult(predictions, evaluate_classifier(predictions, "paid"))


def query_payment_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Return each account's probability of a top-up in the next two weeks."""
    return predict_payments(Sources.parquet(spark, data_dir), cutoff).report(
        "payment-propensity"
    )

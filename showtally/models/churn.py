"""Predict which recently active devices will churn over the next two weeks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.times import DAY, WEEK, day_start, seconds_between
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
from showtally.sources.inputs import Sources
from showtally.workspace import materialize

HORIZON = 2 * WEEK


def build_churn_examples(launches: DataFrame, cutoff: date) -> DataFrame:
    """Build features and churn labels for devices active in the two weeks before each cutoff."""
    daily_activity = launches.groupBy("identity", "day").agg(
        F.count("*").alias("launches"), F.max("ts").alias("last_launch")
    )
    device_stats = (
        expand_by_cutoff(daily_activity, cutoff, HORIZON)
        .groupBy("identity", "cutoff")
        .agg(
            F.count(before("day", HORIZON)).alias("active_days"),
            F.sum(before("launches", HORIZON)).alias("recent_launches"),
            F.count(before("day")).alias("all_days"),
            F.max("days_ago").alias("age"),
            F.max(before("last_launch")).alias("last_launch"),
            decayed_sum(F.lit(1), days=7).alias("habit"),
            (F.count(after("day", HORIZON)) == 0).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )
    days_inactive = (
        seconds_between("last_launch", day_start("cutoff")) / DAY.total_seconds()
    )
    activity_rate = F.col("all_days") / (F.col("age") - days_inactive + 3)
    features = assemble_features(
        days_inactive,
        F.log1p(days_inactive),
        activity_rate,
        # Expected active days since the last launch, given the device's historical rate.
        activity_rate * days_inactive,
        F.col("all_days") == 1,
        F.log1p(F.least("age", F.lit(HORIZON // DAY))),
        *map(F.log1p, ("active_days", "recent_launches", "habit")),
    )
    return device_stats.select("identity", "cutoff", "active_days", "churned", features)


def predict_churn(launches: DataFrame, cutoff: date) -> EvaluationResult:
    """Train on earlier cutoffs, then predict and evaluate each device's churn probability."""
    examples = materialize(build_churn_examples(launches, cutoff))
    predict = fit_classifier(examples.filter(F.col("cutoff") < cutoff), "churned")
    predictions = predict(examples.filter(F.col("cutoff") == cutoff)).select(
        "identity", "active_days", "churned", F.col("prediction").alias("probability")
    )
    return EvaluationResult(predictions, evaluate_classifier(predictions, "churned"))


def query_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Return each recently active device's probability of no app launch in the next two weeks."""
    return predict_churn(Sources.parquet(spark, data_dir).launches, cutoff).report(
        "churn"
    )

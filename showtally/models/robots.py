"""Detect robots from request patterns: regular timing, unusual hours and few payment requests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.times import seconds_between
from showtally.functions.tokens import is_device_identity
from showtally.metrics.accounts import label_devices
from showtally.models.features import assemble_features
from showtally.models.training import (
    EvaluationResult,
    evaluate_classifier,
    fit_classifier,
)
from showtally.operators.frames import union_by_name
from showtally.session import map_concurrently
from showtally.settings import LAUNCH, LOGIN
from showtally.sources.inputs import Sources
from showtally.workspace import materialize

NUM_FOLDS = 5
# Longer gaps are session boundaries and carry no information about request regularity.
_MAX_REQUEST_GAP_SECONDS = 1800


def _request_indicators() -> dict[str, Column]:
    request = F.col("request")
    return {
        "at_night": F.hour("ts").between(2, 7),
        "in_evening": F.hour("ts") >= 18,
        "in_room": request.rlike("/(enter|chat|heartbeat)"),
        "about_money": request.rlike("/(wallet|gifts)"),
        "browsing": request.startswith("GET"),
        "launches": F.col("action") == LAUNCH,
        "logins": F.col("action") == LOGIN,
    }


def build_request_features(requests: DataFrame) -> DataFrame:
    """Return the ``requests`` count and ``features`` of each device identity.

    Gaps are computed within each day at one-second granularity, so a window partition has at most
    86,400 rows.
    """
    indicators = _request_indicators()
    day_window = Window.partitionBy("identity", "day").orderBy("ts")
    gap_seconds = seconds_between(F.lag("ts").over(day_window), "ts")
    per_second_stats = (
        requests.filter(is_device_identity())
        .groupBy("identity", "day", "ts")
        .agg(
            F.count("*").alias("requests"),
            F.min(F.xxhash64("ip_addr")).alias("address"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in indicators.items()
            ),
        )
        .withColumn("pause", gap_seconds)
        .withColumn(
            "log_pause",
            F.when(F.col("pause") <= _MAX_REQUEST_GAP_SECONDS, F.log("pause")),
        )
        .withColumn(
            "change", F.abs(F.col("log_pause") - F.lag("log_pause").over(day_window))
        )
    )
    timing_indicators = {
        "steady": F.col("change") < 0.4,
        "erratic": F.col("change") > 1.2,
        "hasty": F.col("pause") < 6,
        "idle": F.col("pause").between(150, _MAX_REQUEST_GAP_SECONDS),
    }
    device_stats = per_second_stats.groupBy("identity").agg(
        F.count_distinct("address").alias("addresses"),
        F.count_if(F.isnull("pause")).alias("days"),
        F.count("log_pause").alias("pauses"),
        F.avg("log_pause").alias("pause_mean"),
        F.var_pop("log_pause").alias("pause_variance"),
        *(F.sum(name).alias(name) for name in ("requests", *indicators)),
        *(
            F.count_if(condition).alias(name)
            for name, condition in timing_indicators.items()
        ),
    )
    count_cols = (*indicators, *timing_indicators)
    # The smoothing constants shrink estimates towards typical values for devices with few requests.
    features = assemble_features(
        *map(F.log1p, ("requests", "addresses", "days", "pauses", *count_cols)),
        *(F.col(name) / (F.col("requests") + 3) for name in count_cols),
        F.expr("(pause_mean * pauses + 3) / (pauses + 1)"),
        F.expr("ln((pause_variance * pauses + 2) / greatest(pauses + 1, 2))"),
    )
    return device_stats.fillna(0.0).select("identity", "requests", features)


def predict_robots(requests: DataFrame, devices: DataFrame) -> EvaluationResult:
    """Predict each labelled device's out-of-fold robot probability with 5-fold cross-validation."""
    labels = label_devices(devices).withColumn("identity", F.col("did").cast("string"))
    examples = materialize(
        build_request_features(requests)
        .join(labels, "identity")
        .withColumn("fold", F.pmod("did", F.lit(NUM_FOLDS)).cast("int"))
    )

    def predict_fold(fold: int) -> DataFrame:
        predict = fit_classifier(examples.filter(F.col("fold") != fold), "is_robot")
        return predict(examples.filter(F.col("fold") == fold))

    predictions = union_by_name(
        *map_concurrently(examples.sparkSession, predict_fold, range(NUM_FOLDS))
    ).select(
        "did", "requests", "is_robot", "fold", F.col("prediction").alias("probability")
    )
    return EvaluationResult(predictions, evaluate_classifier(predictions, "is_robot"))


def query_robot_device_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's probability of being a robot, using only request features."""
    sources = Sources.parquet(spark, data_dir)
    return predict_robots(sources.requests, sources.devices).report("robot-device")

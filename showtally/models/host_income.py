"""Forecast each host's gift income for the next week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.money import total
from showtally.functions.times import WEEK
from showtally.metrics.gifts import filter_priced_vcy_gifts
from showtally.models.features import (
    after,
    expand_by_cutoff,
    before,
    decayed_sum,
    assemble_features,
)
from showtally.models.training import EvaluationResult, fit_regressor
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.series import group_by_day
from showtally.sources.inputs import Sources
from showtally.workspace import materialize


def build_income_examples(
    shows: DataFrame, gifts: DataFrame, cutoff: date
) -> DataFrame:
    """Build features and next week's ``actual`` income for hosts with a show before each cutoff."""
    daily_activity = union_by_name(
        group_by_day(filter_not_null(shows, "rid"), "start_time", "rid").agg(
            F.count("*").alias("shows")
        ),
        group_by_day(
            filter_priced_vcy_gifts(gifts),
            "send_time",
            F.col("compere_id").alias("rid"),
        ).agg(total("t_price").alias("income")),
    )
    host_stats = (
        expand_by_cutoff(daily_activity, cutoff, WEEK)
        .withColumn(
            "show_days_ago", before(F.when(F.col("shows") > 0, F.col("days_ago")))
        )
        .groupBy("rid", "cutoff")
        .agg(
            F.min("show_days_ago").alias("away"),
            F.max("show_days_ago").alias("age"),
            F.sum(before("shows")).alias("shows"),
            F.sum(before("shows", WEEK)).alias("recent_shows"),
            decayed_sum("shows", days=3).alias("presence"),
            F.count(before("income", 2 * WEEK)).alias("earning_days"),
            total(before("income")).alias("earned"),
            total(before("income", 2 * WEEK)).alias("two_weeks"),
            total(before("income", WEEK)).alias("last_week"),
            total(after("income", WEEK)).alias("actual"),
        )
    )
    # Decays exponentially with the number of shows missed, given the host's historical rate.
    activity_score = F.exp(F.expr("-away * shows / (age - away + 7) / 3"))
    log_weekly_income = F.log1p(F.expr("7 * double(earned) / (age + 3)"))
    features = assemble_features(
        *map(
            F.log1p,
            ("last_week", "two_weeks", "earning_days", "recent_shows", "presence"),
        ),
        log_weekly_income,
        activity_score,
        activity_score * log_weekly_income,
        activity_score * F.log1p("earning_days"),
    )
    return filter_not_null(host_stats, "shows").select(
        "rid", "cutoff", "last_week", "actual", features
    )


def forecast_host_income(
    shows: DataFrame, gifts: DataFrame, cutoff: date
) -> EvaluationResult:
    """Forecast income with a log-scale regression trained on all weeks ending by the cutoff."""
    examples = materialize(build_income_examples(shows, gifts, cutoff))
    predict = fit_regressor(
        examples.filter(F.col("cutoff") < cutoff), F.log1p("actual")
    )
    forecast = F.expm1(F.greatest("prediction", F.lit(0.0))).alias("forecast")
    predictions = predict(examples.filter(F.col("cutoff") == cutoff)).select(
        "rid", "last_week", "actual", forecast
    )
    error_metrics = (
        F.avg((F.log1p(estimate_col) - F.log1p("actual")) ** 2).alias(
            f"{estimate_col}_squared_log_error"
        )
        for estimate_col in ("forecast", "last_week")
    )
    return EvaluationResult(
        predictions, predictions.agg(*error_metrics).first().asDict()
    )


def query_host_gift_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 11)
) -> DataFrame:
    """Return each host's forecast and actual vcy income for next week, alongside last week's."""
    sources = Sources.parquet(spark, data_dir)
    return forecast_host_income(sources.shows, sources.gifts, cutoff).report(
        "host-income"
    )

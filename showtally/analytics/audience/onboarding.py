"""Device onboarding funnel: first launch, sign-up and login."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.times import DAY, seconds_between, interval_lit
from showtally.functions.tokens import is_device_identity
from showtally.operators.funnels import advance_funnel
from showtally.operators.series import align_series, group_by_day
from showtally.settings import LAUNCH, LOGIN, SIGN_UP
from showtally.sources.inputs import Sources
from showtally.workspace import materialize


def onboarding_funnel(
    events: DataFrame, conversion_window: timedelta = DAY
) -> DataFrame:
    """Count devices that sign up and then log in within the window, by day of first launch."""
    # Keep only each device's first launch, so the log is parsed once and the result stays small.
    non_launch_ts = F.when(F.col("action") != LAUNCH, F.col("ts")).alias("instant")
    funnel_events = materialize(
        events.filter(is_device_identity())
        .groupBy("identity", "action", non_launch_ts)
        .agg(F.min("ts").alias("ts"))
        .drop("instant")
    )

    def filter_by_action(action: str) -> DataFrame:
        return funnel_events.filter(F.col("action") == action)

    launched = filter_by_action(LAUNCH).select(
        "identity",
        F.col("ts").alias("start"),
        F.col("ts").alias("reached"),
        (F.col("ts") + interval_lit(conversion_window)).alias("deadline"),
    )
    signed_up = advance_funnel(launched, filter_by_action(SIGN_UP), "identity", "ts")
    logged_in = advance_funnel(signed_up, filter_by_action(LOGIN), "identity", "ts")
    elapsed_seconds = seconds_between("start", "reached").cast("double")
    count_cols = ["launched", "signed_up", "logged_in"]
    return (
        align_series(
            group_by_day(launched, "start").agg(F.count("*").alias("launched")),
            group_by_day(signed_up, "start").agg(
                F.count("*").alias("signed_up"),
                F.avg(elapsed_seconds).alias("mean_seconds_to_sign_up"),
            ),
            group_by_day(logged_in, "start").agg(F.count("*").alias("logged_in")),
        )
        .fillna(0, count_cols)
        .select(F.col("day").alias("start_day"), *count_cols, "mean_seconds_to_sign_up")
    )


def query_onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new devices that sign up and log in within 24 hours."""
    return onboarding_funnel(
        Sources.parquet(spark, data_dir).auth_events(LAUNCH, SIGN_UP, LOGIN)
    )

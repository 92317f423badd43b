"""Metrics from the access log: launches, logins and sign-ups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.functions.tokens import is_device_identity
from showtally.settings import LAUNCH, LOGIN, SIGN_UP
from showtally.sources.inputs import Sources

IDENTITY_KEY = ("day", "action", "identity")
IDENTITY_COUNTS_SCHEMA = "day date, user_logined bigint, dau bigint"


def is_counted_login() -> Column:
    """Return whether a request counts towards ``user_logined``. The empty identity counts once."""
    return (F.col("action") == LOGIN) & F.col("identity").isNotNull()


def is_counted_launch() -> Column:
    """Return whether a request counts towards ``dau``. The empty identity is excluded."""
    return (F.col("action") == LAUNCH) & is_device_identity()


def identity_count_aggregates() -> list[Column]:
    """Return the ``user_logined`` and ``dau`` aggregates. Rows must be unique on ``IDENTITY_KEY``."""
    return [
        F.count_if(is_counted_login()).alias("user_logined"),
        F.count_if(is_counted_launch()).alias("dau"),
    ]


def identity_counts(requests: DataFrame) -> DataFrame:
    """Count distinct login identities and distinct launch identities for each day in ``requests``."""
    identity = F.when(F.col("action").isin(LOGIN, LAUNCH), F.col("identity")).alias(
        "identity"
    )
    distinct_identities = requests.select("day", "action", identity).distinct()
    return distinct_identities.groupBy("day").agg(*identity_count_aggregates())


def count_daily_tokens(events: DataFrame) -> DataFrame:
    """Count sign-ups with a token, and distinct raw login tokens, per day."""
    return events.groupBy("day").agg(
        F.count(F.when(F.col("action") == SIGN_UP, F.col("token"))).alias(
            "registrations"
        ),
        F.count_distinct(F.when(F.col("action") == LOGIN, F.col("token"))).alias(
            "login_tokens"
        ),
    )


def compute_auth_history(sources: Sources) -> DataFrame:
    """Apply ``count_daily_tokens`` to all access logs, dropping the incomplete first day."""
    in_access_log = F.col("file_name").startswith(sources.settings.log_base_name)
    events = sources.auth_events(SIGN_UP, LOGIN).filter(in_access_log)
    ranked_days = count_daily_tokens(events).withColumn(
        "nth", F.row_number().over(Window.orderBy("day"))
    )
    return ranked_days.filter(F.col("nth") > 1).drop("nth")


def query_dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users (devices that launch the app) for each day with a request."""
    return identity_counts(Sources.parquet(spark, data_dir).requests).select(
        "day", "dau"
    )


def query_login_identities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of devices that log in, for each day with a request."""
    return identity_counts(Sources.parquet(spark, data_dir).requests).select(
        "day", "user_logined"
    )


def query_auth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-up and distinct login token counts for each day fully covered by the logs."""
    return compute_auth_history(Sources.parquet(spark, data_dir))

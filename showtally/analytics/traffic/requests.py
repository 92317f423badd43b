"""Access log request filters, token summaries and endpoint health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.log_fields import (
    LOG_FIELDS,
    endpoint,
    status_in_class,
    parse_unsigned_int,
)
from showtally.functions.times import hour_start
from showtally.functions.tokens import token_identity, token_format
from showtally.operators.frames import filter_not_null
from showtally.sources.access_log import parse_lines, is_successful
from showtally.sources.inputs import Sources

_MATCH_COLUMNS = ("ts", "token", "day")
# Longer values are invalid, and enough of them would overflow the sum.
_BODY_SIZE_DIGITS = 12


def filter_requests_by_prefix(sources: Sources, prefix: str) -> DataFrame:
    """Return the successful requests that start with the literal ``prefix``."""
    return sources.requests_to(prefix).filter(is_successful()).select(*_MATCH_COLUMNS)


def filter_requests_by_regex(sources: Sources, pattern: str) -> DataFrame:
    """Return the successful requests that match a Java regular expression.

    A leading ``^`` is added if missing, which anchors only the pattern's first alternative.
    """
    is_match = F.col("request").rlike("^" + pattern.removeprefix("^"))
    return sources.requests.filter(is_successful() & is_match).select(*_MATCH_COLUMNS)


def token_identities(requests: DataFrame) -> DataFrame:
    """Return each distinct token with its format, identity and request count."""
    tokens_df = (
        filter_not_null(requests, "token")
        .groupBy("token")
        .agg(F.count("*").alias("requests"))
    )
    format_col = token_format("token")
    identity_col = token_identity("token")
    return tokens_df.select(
        "token", format_col.alias("shape"), identity_col.alias("identity"), "requests"
    )


def endpoint_health(requests: DataFrame) -> DataFrame:
    """Aggregate requests, successes, errors and bytes sent by hour and endpoint."""
    bytes_sent = F.sum(parse_unsigned_int("body_size", _BODY_SIZE_DIGITS))
    return requests.groupBy(
        hour_start("ts").alias("hour_start"), endpoint("request").alias("endpoint")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(is_successful()).alias("ok"),
        F.count_if(status_in_class("status", 4)).alias("client_errors"),
        F.count_if(status_in_class("status", 5)).alias("server_errors"),
        F.coalesce(bytes_sent, F.lit(0)).alias("body_bytes"),
    )


def query_access_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into its 11 string fields, with a null ``ts`` for malformed lines."""
    parsed_df = parse_lines(Sources.parquet(spark, data_dir).log_lines)
    return parsed_df.select("file_name", *LOG_FIELDS, "ts", "day")


def query_requests_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "POST /v1/passport/"
) -> DataFrame:
    """Return the timestamp and token of successful requests that start with a literal prefix."""
    return filter_requests_by_prefix(Sources.parquet(spark, data_dir), prefix)


def query_requests_by_regex(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "POST /v[0-9]+/passport/login[ ?]|/wallet",
) -> DataFrame:
    """Return the timestamp and token of successful requests that match a regular expression."""
    return filter_requests_by_regex(Sources.parquet(spark, data_dir), pattern)


def query_token_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each token in the log to its device identity, including tokens that have none."""
    return token_identities(Sources.parquet(spark, data_dir).requests)


def query_endpoint_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic and errors per endpoint, to distinguish outages from usage drops."""
    return endpoint_health(Sources.parquet(spark, data_dir).requests)

"""Approximate heavy hitters among client IP addresses, without an exact count per address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.frames import filter_not_null
from showtally.sources.inputs import Sources

# A frequent-items sketch of this size has a count error below 0.05% of the day's requests.
_MAX_TRACKED_ADDRESSES = 6000
# The reporting threshold is lowered by this margin to compensate for that error.
_ERROR_MARGIN = 0.001


def find_heavy_hitters(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every IP address with at least ``min_share`` of a day's requests.

    The result may include false positives just below that share.
    """
    if min_share < 2 * _ERROR_MARGIN:
        raise ValueError(f"the sketch cannot resolve shares under {2 * _ERROR_MARGIN}")
    threshold = min_share - _ERROR_MARGIN
    k = int(1 / threshold) + 1
    top_addresses = F.expr(f"approx_top_k(ip_addr, {k}, {_MAX_TRACKED_ADDRESSES})")
    return (
        filter_not_null(requests, "ip_addr")
        .groupBy("day")
        .agg(top_addresses.alias("busiest"), F.count("*").alias("day_requests"))
        .select("day", F.inline("busiest").alias("ip_addr", "requests"), "day_requests")
        .filter(F.col("requests") >= threshold * F.col("day_requests"))
    )


def query_approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses with at least 1% of a day's requests, using bounded memory."""
    return find_heavy_hitters(Sources.parquet(spark, data_dir).requests)

"""Sessionization of requests by device."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.times import MINUTE, slot
from showtally.functions.tokens import is_device_identity
from showtally.operators.sessions import with_session_start
from showtally.settings import LAUNCH
from showtally.sources.inputs import Sources
from showtally.workspace import materialize

SESSION_GAP = 30 * MINUTE


def request_sessions(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per device session, splitting on inactivity longer than ``gap``.

    Requests in the same time bucket of width ``gap`` always share a session. They are
    pre-aggregated by bucket and IP address before any sort, so even the busiest device has only
    one row per bucket in its window partition.
    """
    ip_buckets_df = materialize(
        requests.filter(is_device_identity())
        .groupBy("identity", slot("ts", gap).alias("slot"), "ip_addr")
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.count("*").alias("requests"),
            F.count_if(F.col("action") == LAUNCH).alias("launches"),
        )
    )
    buckets_df = ip_buckets_df.groupBy("identity", "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sessions_df = with_session_start(buckets_df, ["identity"], gap).select(
        "identity", "slot", F.col("run_start").alias("session_start")
    )
    return (
        ip_buckets_df.join(sessions_df, ["identity", "slot"])
        .groupBy("identity", "session_start")
        .agg(
            F.max("end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("launches").alias("launches"),
            F.count_distinct("ip_addr").alias("addresses"),
        )
    )


def query_request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions, using a 30-minute inactivity timeout."""
    return request_sessions(Sources.parquet(spark, data_dir).requests)

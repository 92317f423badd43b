"""Streaming ingestion of access log files into the request table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.jobs.ingest import RequestStore, classify_lines
from showtally.operators.frames import union_by_name
from showtally.sources.access_log import is_successful
from showtally.sources.inputs import Sources
from showtally.streaming.replay import replay_log_files
from showtally.streaming.runner import StreamRunner
from showtally.workspace import make_unique_path


def start_log_ingest_stream(
    lines_df: DataFrame, store: RequestStore, runner: StreamRunner
) -> StreamingQuery:
    """Start a stream that appends requests and quarantined lines exactly once.

    Spark's file sink records each micro-batch's files in a manifest, and readers of the store see
    only the files listed there. The batch job must not write to the same store.
    """
    writer = (
        classify_lines(lines_df)
        .writeStream.format("parquet")
        .partitionBy(*store.partition_by)
    )
    return runner.start(store.spark, writer.option("path", store.path))


def query_stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and count stored lines per file and day. Quarantined lines have a null day."""
    store = RequestStore(spark, make_unique_path(spark, "requests"))
    replay_log_files(
        Sources.parquet(spark, data_dir),
        lambda lines_df, runner: start_log_ingest_stream(lines_df, store, runner),
    )
    return (
        union_by_name(store.requests(), store.quarantine())
        .groupBy("file_name", "day")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_successful()).alias("ok_count"),
        )
    )

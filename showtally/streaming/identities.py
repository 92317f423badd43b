"""Count daily logins and active users from a log stream, incrementally or once at day close."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.functions.times import DAY, SECOND, wall_clock_seconds, interval_lit
from showtally.jobs.warehouse import create_temp_warehouse
from showtally.metrics.auth import (
    IDENTITY_KEY,
    identity_counts,
    identity_count_aggregates,
)
from showtally.plans.schedule import DAY_CLOSE_GRACE_PERIOD
from showtally.settings import LAUNCH, LOGIN
from showtally.sinks.keyed import KeyedTable
from showtally.sinks.parquet import DayPartitionedTable
from showtally.sources.inputs import Sources
from showtally.sources.schemas import ACCESS_LOG
from showtally.streaming.deduplication import deduplicate_batch
from showtally.streaming.replay import replay_log_files, replay_tables
from showtally.streaming.runner import StreamRunner
from showtally.workspace import cached

_CLOSING_MARKER = "closing"


def keep_identity_counts(
    arriving: Sources, counts: DayPartitionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that upserts the daily counts each batch changes, never dropping late data."""
    totals = KeyedTable(
        arriving.spark, f"{runner.folder}/totals", counts.schema, ("day",)
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_identities = deduplicate_batch(
                batch_df, "day", f"{runner.folder}/seen", batch_id
            )
        increments = new_identities.groupBy("day").agg(*identity_count_aggregates())
        totals.accumulate(increments, {"user_logined": F.sum, "dau": F.sum}, batch_id)
        counts.upsert(totals.changed_in(batch_id))

    return runner.for_each_batch(
        arriving.auth_events(LOGIN, LAUNCH).select(*IDENTITY_KEY), update_counts
    )


def close_days(
    arriving: Sources, counts: DayPartitionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that publishes each day's counts once and then evicts that day's state.

    Log files must arrive in name order, with the live file last. A day closes at the end of the
    first file with a request an hour or more past the day's end; later files do not count for it.

    The watermark finalizes a day's window when that request is seen, but it advances only between
    batches. So each request also emits a marker naming its file as a candidate to close the
    previous day. The markers are output with that day's window and identify the exact cutoff file,
    regardless of how the files were batched.
    """
    event_time = F.timestamp_seconds(wall_clock_seconds("ts"))
    is_login_or_launch = F.col("action").isin(LOGIN, LAUNCH)

    def build_event(timestamp: Column, action: Column, identity: Column) -> Column:
        return F.struct(
            timestamp.alias("time"), action.alias("action"), identity.alias("identity")
        )

    events = F.array(
        build_event(
            event_time,
            F.when(is_login_or_launch, F.col("action")),
            F.when(is_login_or_launch, F.col("identity")),
        ),
        build_event(
            event_time - interval_lit(DAY + DAY_CLOSE_GRACE_PERIOD),
            F.lit(_CLOSING_MARKER),
            F.lit(None).cast("string"),
        ),
    )
    finalized_df = (
        arriving.requests.select("file_name", F.inline(events))
        .withWatermark("time", f"{DAY_CLOSE_GRACE_PERIOD // SECOND} seconds")
        .groupBy(F.window("time", "1 day"), "file_name", "action", "identity")
        .count()
    )

    def publish_counts(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            counts.upsert(
                _count_identities_at_close(batch_df, arriving.settings.log_base_name)
            )

    return runner.for_each_batch(finalized_df, publish_counts, mode="append")


def _count_identities_at_close(finalized_df: DataFrame, live_file: str) -> DataFrame:
    day = F.date_from_unix_date(
        (F.unix_seconds("window.start") / (DAY // SECOND)).cast("int")
    )
    file_sort_key = F.struct(
        (F.col("file_name") == live_file).alias("is_live"), "file_name"
    )
    events = finalized_df.select(
        day.alias("day"), file_sort_key.alias("file"), "action", "identity"
    )
    # A file that closes a day closes all earlier days too.
    closing_files = (
        events.groupBy("day")
        .agg(
            F.min(F.when(F.col("action") == _CLOSING_MARKER, F.col("file"))).alias(
                "last_file"
            )
        )
        .withColumn("last_file", F.min("last_file").over(Window.orderBy(F.desc("day"))))
    )
    # One row per calendar day, so it is safe to broadcast.
    on_time_events = events.join(F.broadcast(closing_files), "day").filter(
        "file <= last_file"
    )
    return identity_counts(on_time_events.filter(F.col("action").isin(LOGIN, LAUNCH)))


def query_stream_daily_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as an out-of-order stream and return daily logins and active users."""
    counts = create_temp_warehouse(spark).identity_counts
    replay_tables(
        Sources.parquet(spark, data_dir),
        [ACCESS_LOG],
        lambda arriving, runner: keep_identity_counts(arriving, counts, runner),
    )
    return counts.read()


def query_stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return logins and active users as finalized an hour after each day."""
    sources = Sources.parquet(spark, data_dir)
    counts = create_temp_warehouse(spark).closed_days
    replay_log_files(
        sources,
        lambda lines, runner: close_days(sources.with_log(lines), counts, runner),
    )
    return counts.read()

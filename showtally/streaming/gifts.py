"""Compute trending hosts and gift combos from a gift stream. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.functions.money import MONEY_TYPE, currency_totals, price_in_currency
from showtally.functions.times import SECOND, timestamp_lit
from showtally.operators.frames import filter_not_null
from showtally.operators.series import align_series
from showtally.operators.sessions import sessionize
from showtally.settings import VCY
from showtally.sinks.keyed import DELETED_COLUMN, KeyedTable
from showtally.sources.inputs import Sources
from showtally.sources.schemas import GIFTS
from showtally.streaming.replay import replay_tables
from showtally.streaming.runner import StreamRunner
from showtally.workspace import cached, make_unique_path

COMBO_GAP = 30 * SECOND
COMBO_MIN_GIFTS = 3

_SENDER_HOST_KEY = ("uuid", "compere_id")


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of gift totals per host and sliding window."""
    schema = (
        "window_start timestamp_ntz, compere_id bigint, gifts bigint,"
        f" vcy_received {MONEY_TYPE}, vfc_received {MONEY_TYPE}"
    )
    return KeyedTable(spark, path, schema, ("window_start", "compere_id"))


def start_gift_window_stream(
    arriving: Sources, windows: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that upserts host gift totals for one-hour windows sliding by 15 minutes."""
    window_totals = (
        filter_not_null(arriving.gifts, "compere_id", "send_time")
        .groupBy(F.window("send_time", "1 hour", "15 minutes"), "compere_id")
        .agg(F.count("*").alias("gifts"), *currency_totals())
        .withColumn("window_start", F.col("window.start"))
    )
    return runner.for_each_batch(window_totals, windows.upsert)


def run_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of gift sessions (runs) per sender and host.

    Short sessions are stored too, because they may still grow into combos.
    """
    schema = (
        "uuid string, compere_id bigint, start timestamp_ntz, end timestamp_ntz,"
        f" gifts bigint, vcy_value {MONEY_TYPE}"
    )
    return KeyedTable(spark, path, schema, (*_SENDER_HOST_KEY, "start"))


def filter_combos(runs: KeyedTable) -> DataFrame:
    """Return the stored sessions with enough gifts to count as combos."""
    combos = runs.read().filter(F.col("gifts") >= COMBO_MIN_GIFTS)
    return combos.withColumnsRenamed({"start": "combo_start", "end": "combo_end"})


def merge_gift_batch(runs: KeyedTable, gifts: DataFrame, batch_id: int) -> None:
    """Merge a batch of gifts with nearby stored sessions, and upsert or delete the changed ones."""
    gift_intervals = filter_not_null(gifts, *_SENDER_HOST_KEY, "send_time").select(
        *_SENDER_HOST_KEY,
        F.col("send_time").alias("start"),
        F.col("send_time").alias("end"),
        F.lit(1).alias("gifts"),
        F.coalesce(price_in_currency(VCY), F.lit(0)).alias("vcy_value"),
    )
    earliest, latest = gift_intervals.agg(F.min("start"), F.max("end")).first()
    if earliest is None:
        return
    within_gap = (F.col("end") >= timestamp_lit(earliest - COMBO_GAP)) & (
        F.col("start") <= timestamp_lit(latest + COMBO_GAP)
    )
    batch_keys = gift_intervals.select(*_SENDER_HOST_KEY).distinct()
    with cached(
        runs.read(batch_id, within_gap).join(
            batch_keys, list(_SENDER_HOST_KEY), "left_semi"
        )
    ) as stored_df:
        merged_df = sessionize(
            gift_intervals.unionByName(stored_df),
            _SENDER_HOST_KEY,
            COMBO_GAP,
            ["gifts", "vcy_value"],
        )
        previous_df = stored_df.select(
            *runs.keys, F.col("end").alias("old_end"), F.col("gifts").alias("old_gifts")
        )
        changes_df = (
            align_series(merged_df, previous_df, keys=runs.keys)
            .filter(~F.col("gifts").eqNullSafe(F.col("old_gifts")))
            .withColumns(
                {DELETED_COLUMN: F.isnull("gifts"), "end": F.coalesce("end", "old_end")}
            )
        )
        runs.upsert(changes_df, batch_id)


def keep_gift_combos(
    arriving: Sources, runs: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that incrementally updates the gift sessions.

    Spark's session windows do not support update mode, so the table itself holds the state.
    """
    return runner.for_each_batch(
        arriving.gifts, lambda gifts, batch_id: merge_gift_batch(runs, gifts, batch_id)
    )


def query_stream_host_gift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay gifts as a stream and return each host's totals per sliding one-hour window."""
    windows = window_table(spark, make_unique_path(spark, "gift-windows"))
    replay_tables(
        Sources.parquet(spark, data_dir),
        [GIFTS],
        lambda arriving, runner: start_gift_window_stream(arriving, windows, runner),
    )
    return windows.read()


def query_stream_gift_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay gifts as a stream and return combos: three or more gifts at most 30 seconds apart."""
    runs = run_table(spark, make_unique_path(spark, "gift-runs"))
    replay_tables(
        Sources.parquet(spark, data_dir),
        [GIFTS],
        lambda arriving, runner: keep_gift_combos(arriving, runs, runner),
    )
    return filter_combos(runs)

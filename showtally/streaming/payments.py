"""Running payment totals over a stream that may contain duplicate payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.functions.money import MONEY_TYPE, total
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.salting import broadcast_if_small
from showtally.sinks.keyed import LARGE_TABLE_BUCKETS, KeyedTable
from showtally.sources.inputs import Sources
from showtally.sources.schemas import PAYMENTS
from showtally.streaming.deduplication import deduplicate_batch
from showtally.streaming.replay import replay_tables
from showtally.streaming.runner import StreamRunner
from showtally.workspace import cached, make_unique_path

_PAYER_AGGREGATES = {
    "known_account": F.max,
    "payments": F.sum,
    "amount": F.sum,
    "first_payment": F.min,
    "last_payment": F.max,
}


def payer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-payer totals, keyed by ``uuid``."""
    schema = (
        f"uuid string, known_account boolean, payments bigint, amount {MONEY_TYPE},"
        " first_payment timestamp_ntz, last_payment timestamp_ntz"
    )
    return KeyedTable(spark, path, schema, ("uuid",), buckets=LARGE_TABLE_BUCKETS)


def keep_payer_totals(
    arriving: Sources, payers: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a stream that upserts the totals of the payers affected by each micro-batch.

    Identical rows are deduplicated to one payment, however far apart they arrive.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_payments_df = deduplicate_batch(
                batch_df, "complete_time", f"{runner.folder}/seen", batch_id
            )
        increments_df = new_payments_df.groupBy("uuid").agg(
            F.count("*").alias("payments"),
            total("money").alias("amount"),
            F.min("complete_time").alias("first_payment"),
            F.max("complete_time").alias("last_payment"),
        )
        with cached(
            increments_df.withColumn("known_account", F.lit(False))
        ) as increments_df:
            # Look up only this batch's payers. Broadcasting a small key set avoids shuffling accounts.
            payer_keys_df = broadcast_if_small(increments_df.select("uuid"))
            known_accounts_df = arriving.accounts.join(
                payer_keys_df, "uuid", "left_semi"
            )
            known_accounts_df = known_accounts_df.select(
                "uuid", F.lit(True).alias("known_account")
            )
            payers.accumulate(
                union_by_name(increments_df, known_accounts_df),
                _PAYER_AGGREGATES,
                batch_id,
            )

    return runner.for_each_batch(
        filter_not_null(arriving.payments, *PAYMENTS.types), process_batch
    )


def query_stream_payer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payments and return each payer's stored deduplicated count and total amount."""
    payers = payer_table(spark, make_unique_path(spark, "payer-totals"))
    replay_tables(
        Sources.parquet(spark, data_dir),
        [PAYMENTS],
        lambda stream_sources, runner: keep_payer_totals(
            stream_sources, payers, runner
        ),
    )
    return payers.read()

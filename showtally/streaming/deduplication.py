"""Deduplicate a stream across micro-batches.

Spark's state store looks rows up one at a time and replays its changelog on every restart. Instead,
previously seen rows are stored in a Parquet state table partitioned by week, and each batch is
deduplicated against the weeks it covers in a single aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.times import week_start
from showtally.operators.frames import union_by_name
from showtally.operators.salting import can_broadcast
from showtally.sinks.parquet import PartitionedTable

# The ``shelf`` partition value for rows with a null time. All others use the Monday of their week.
_UNDATED_PARTITION = "undated"


def deduplicate_batch(
    df: DataFrame, time_column: str, state_path: str, batch_id: int
) -> DataFrame:
    """Return the distinct rows not seen in any earlier batch. Idempotent if the batch is retried.

    New rows are added to the state table, partitioned by the week of ``time_column``. Duplicates
    are combined before the shuffle, and nulls compare equal. ``df`` is read more than once, so it
    should be cached.
    """
    spark = df.sparkSession
    schema = f"{', '.join(map(' '.join, df.dtypes))}, shelf string, batch bigint"
    state_table = PartitionedTable(spark, state_path, schema, ("shelf", "batch"))
    week_partition = F.coalesce(
        week_start(time_column).cast("string"), F.lit(_UNDATED_PARTITION)
    )
    partition_counts = dict(df.groupBy(week_partition).count().collect())
    seen_df = state_table.read(only=partition_counts).filter(F.col("batch") < batch_id)
    if can_broadcast(spark, sum(partition_counts.values())):
        # Broadcast a small batch's row hashes so that only possible duplicates are shuffled.
        row_hash = F.xxhash64(*df.columns)
        batch_hashes = F.broadcast(df.select(row_hash.alias("_hash")))
        seen_df = seen_df.join(batch_hashes, row_hash == F.col("_hash"), "left_semi")
    is_current_batch = F.col("batch") == batch_id
    new_df = (
        union_by_name(df.withColumn("batch", F.lit(batch_id)), seen_df)
        .groupBy(*df.columns)
        .agg(F.min("batch").alias("batch"))
        .filter(is_current_batch)
    )
    state_table.replace_partitions(
        new_df.withColumn("shelf", week_partition).hint("rebalance", "shelf")
    )
    return (
        state_table.read(only=partition_counts)
        .filter(is_current_batch)
        .select(*df.columns)
    )

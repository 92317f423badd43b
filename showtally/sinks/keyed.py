"""Keyed upserts on plain Parquet for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.frames import (
    parse_column_types,
    conform_to_schema,
    union_by_name,
)
from showtally.operators.ranking import top_k
from showtally.operators.running import AggregateFunctions
from showtally.operators.salting import can_broadcast
from showtally.sinks.parquet import PartitionedTable
from showtally.workspace import cached

# Optional tombstone column: a change row with this set to true deletes its key.
DELETED_COLUMN = "deleted"
# Bucket count for tables whose key cardinality grows with usage, unlike tables keyed by day.
LARGE_TABLE_BUCKETS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: micro-batches write only changed rows, and the latest per key wins.

    Each batch writes only its own partition, so retries are idempotent.
    Every ``compact_every``-th batch compacts the table by also rewriting the unchanged rows, and
    reads start from the latest compaction.
    Keys are hash-partitioned into ``buckets``; the bucket count must not change for an existing
    table. A batch reads only the buckets that contain its keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    compact_every: int = 100
    buckets: int = 1

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write the batch's changes, which must have at most one row per key."""
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        batch_df = changes.withColumn("version", F.lit(batch_id))
        if batch_id and batch_id % self.compact_every == 0:
            latest = self._latest(
                union_by_name(batch_df, self._versions(before=batch_id))
            )
            batch_df = latest.filter(
                ~F.col(DELETED_COLUMN) | (F.col("version") == batch_id)
            )
        batch_df = batch_df.withColumns(
            {"batch": F.lit(batch_id), "bucket": self._bucket(self._key)}
        )
        if self.buckets > 1:
            batch_df = batch_df.hint("rebalance", "bucket")
        self._batches.replace_partitions(batch_df)

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current rows, or the table state prior to batch ``before``.

        ``where`` is pushed down to the scan, ahead of deduplication. If it matches one version of a
        key, it must also match all later versions.
        """
        versions = self._versions(before)
        return self._current(versions if where is None else versions.filter(where))

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but only for the keys in ``keys_df``, which is evaluated twice.

        Other keys are filtered out before deduplication.
        """
        lookup_keys = keys_df.select(self._key.alias("_key")).distinct()
        bucket_counts = dict(
            lookup_keys.groupBy(self._bucket(F.col("_key"))).count().collect()
        )
        if can_broadcast(self.spark, sum(bucket_counts.values())):
            lookup_keys = F.broadcast(lookup_keys)
        versions = self._versions(before).filter(
            F.col("bucket").isin(list(bucket_counts))
        )
        return self._current(
            versions.join(lookup_keys, self._key == F.col("_key"), "left_semi")
        )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        changes = self._batches.read(only=[batch_id]).filter(
            F.col("version") == batch_id
        )
        return conform_to_schema(changes.filter(~F.col(DELETED_COLUMN)), self.schema)

    def accumulate(
        self, df: DataFrame, agg_funcs: AggregateFunctions, batch_id: int
    ) -> None:
        """Aggregate ``df`` into the stored rows by key, and upsert the new or changed rows."""
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        is_changed = F.count("is_stored") == 0
        for name, agg_func in agg_funcs.items():
            is_changed |= ~agg_func(name).eqNullSafe(
                F.max(F.when(F.col("is_stored"), F.col(name)))
            )
        with cached(df.groupBy(*self.keys).agg(*agg_exprs)) as batch_aggregates:
            stored = self.rows_for(batch_aggregates, before=batch_id).withColumn(
                "is_stored", F.lit(True)
            )
            grouped = union_by_name(batch_aggregates, stored).groupBy(*self.keys)
            self.upsert(
                grouped.agg(is_changed.alias("changed"), *agg_exprs).filter("changed"),
                batch_id,
            )

    @property
    def _key(self) -> Column:
        """The key columns as a struct with the declared types, so comparisons are null-safe."""
        column_types = parse_column_types(self.schema)
        return F.struct(
            *(F.col(name).cast(column_types[name]).alias(name) for name in self.keys)
        )

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    @property
    def _batches(self) -> PartitionedTable:
        schema = f"{self.schema}, {DELETED_COLUMN} boolean, version bigint, batch bigint, bucket int"
        return PartitionedTable(self.spark, self.path, schema, ("batch", "bucket"))

    def _current(self, versions: DataFrame) -> DataFrame:
        return conform_to_schema(
            self._latest(versions).filter(~F.col(DELETED_COLUMN)), self.schema
        )

    def _versions(self, before: int | None) -> DataFrame:
        batch_ids = [
            n
            for n in map(int, self._batches.partitions())
            if before is None or n < before
        ]
        last_compaction_id = max(
            (n for n in batch_ids if n % self.compact_every == 0), default=0
        )
        return self._batches.read(
            only=[n for n in batch_ids if n >= last_compaction_id]
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return top_k(versions, self.keys, [F.desc("version")], 1)

"""Salting and broadcast helpers for skewed joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. It cannot when one side was just aggregated on the join key, as is typical for a lookup.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.settings import OPTION_PREFIX
from showtally.workspace import cached

HOT_KEY_ROWS_OPTION = f"{OPTION_PREFIX}hot_key_rows"
_DEFAULT_HOT_KEY_ROWS = 500_000
BROADCAST_ROWS_OPTION = f"{OPTION_PREFIX}broadcast_rows"
_DEFAULT_BROADCAST_ROWS = 500_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 1000


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_OPTION, str(_DEFAULT_HOT_KEY_ROWS))
    )


class SaltedFrame:
    """A DataFrame prepared for joins on ``key``, with hot keys salted across tasks.

    Hot keys are detected once, on construction, from ``rows`` or from ``keys``, a cheaper DataFrame
    with the same keys. The salt is a hash of the row, so partitioning is deterministic across task
    retries; exact duplicates should be aggregated beforehand.
    """

    def __init__(self, rows: DataFrame, key: str, keys: DataFrame | None = None):
        threshold = _get_hot_key_threshold(rows)
        self.key = key
        # Match hot keys by hash, which works for any key type and for nulls.
        self._key_hash = F.xxhash64(
            F.col(key).cast(rows.schema[key].dataType.simpleString())
        )
        key_counts = (
            (rows if keys is None else keys)
            .groupBy(key)
            .count()
            .filter(F.col("count") > threshold)
        )
        top_keys = (
            key_counts.select("*", self._key_hash)
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        self.hot_keys = [value for value, _, _ in top_keys]
        self._hot_hashes = [key_hash for _, _, key_hash in top_keys]
        self._salts = (
            min(_MAX_SALTS, 1 + top_keys[0]["count"] // threshold) if top_keys else 1
        )
        self._on = [key, "_salt"] if top_keys else [key]
        self._rows = self._with_salt(rows)

    def _salt_count(self) -> Column:
        return F.when(self._key_hash.isin(self._hot_hashes), self._salts).otherwise(1)

    def _with_salt(self, rows: DataFrame) -> DataFrame:
        if not self._hot_hashes:
            return rows
        return rows.withColumn(
            "_salt", F.pmod(F.hash(*rows.columns), self._salt_count())
        )

    def like(self, rows: DataFrame) -> Self:
        """Salt another DataFrame that has the same hot keys, without recounting them."""
        salted = copy(self)
        salted._rows = self._with_salt(rows)
        return salted

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join to ``other``, replicating its hot-key rows for each salt value."""
        if self._hot_hashes:
            salts = F.sequence(F.lit(0), self._salt_count() - 1)
            other = other.withColumn("_salt", F.explode(salts))
        return self._rows.join(other, self._on, how).drop("_salt")

    @contextmanager
    def pinned(self) -> Iterator[Self]:
        """Yield a partitioned, sorted and cached copy, so repeated joins shuffle only the other side."""
        partitioned_df = self._rows.repartition(*self._on).sortWithinPartitions(
            *self._on
        )
        with cached(partitioned_df):
            cached_frame = copy(self)
            cached_frame._rows = partitioned_df
            yield cached_frame


def can_broadcast(spark: SparkSession, rows: int) -> bool:
    """Return whether a narrow table with this row count is small enough to broadcast."""
    return rows <= int(
        spark.conf.get(BROADCAST_ROWS_OPTION, str(_DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow table's rows and add a broadcast hint if it is small enough."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, df.count()) else df


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a narrow lookup table, broadcasting if it is small and salting if not."""
    if can_broadcast(lookup_df.sparkSession, lookup_df.count()):
        return rows.join(F.broadcast(lookup_df), key, how)
    return SaltedFrame(rows, key).join(lookup_df, how)


def with_node_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``value_a`` and ``value_b`` to materialized pairs of nodes ``a`` and ``b``.

    ``node_values`` has two columns: a node and its value. High-degree nodes are salted.
    """
    may_have_hot_keys = pairs.count() > _get_hot_key_threshold(pairs)
    joined = pairs
    for node_col in ("a", "b"):
        lookup_df = node_values.toDF(node_col, f"value_{node_col}")
        joined = (
            SaltedFrame(joined, node_col, pairs).join(lookup_df)
            if may_have_hot_keys
            else joined.join(lookup_df, node_col)
        )
    return joined


def reshuffle_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that AQE can split a skewed join against it.

    This costs a shuffle of the small side. Use it when the large side is too expensive to count.
    """
    return aggregated_df.hint("rebalance")

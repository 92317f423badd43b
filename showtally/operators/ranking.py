"""Top-k, ranks and exact medians for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.columns import ColumnLike
from showtally.operators.frames import filter_not_null
from showtally.operators.running import with_running_aggregates

# Values within about one percent of each other share a block.
_BLOCKS_PER_LOG_UNIT = 100


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with their row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even a large key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def log_bucket(value_col: str) -> Column:
    """Return a log-scale block number for values of any sign and magnitude."""
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and distinct number in ``value_col``, ranked within the key.

    ``ties`` counts the rows with that value, ``below`` those with a smaller value and ``size`` all
    of the key's rows with a non-null value.
    """
    counts = (
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("ties"))
    )
    counts = counts.withColumn("block", log_bucket(value_col))
    key_window = Window.partitionBy(*keys)
    block_offsets = (
        counts.groupBy(*keys, "block")
        .agg(F.sum("ties").alias("rows"))
        .select(
            *keys,
            "block",
            (F.sum("rows").over(key_window.orderBy("block")) - F.col("rows")).alias(
                "before"
            ),
            F.sum("rows").over(key_window).alias("size"),
        )
    )
    block_running_count = F.sum("ties").over(
        Window.partitionBy(*keys, "block").orderBy(value_col)
    )
    count_below = F.col("before") + block_running_count - F.col("ties")
    return counts.join(block_offsets, [*keys, "block"]).select(
        *keys, value_col, "ties", count_below.alias("below"), "size"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per key, averaging the middle two values for an even count."""
    ends_at_or_after_midpoint = 2 * (F.col("below") + F.col("ties")) >= F.col("size")
    starts_at_or_before_midpoint = 2 * F.col("below") <= F.col("size")
    return (
        rank_distinct_values(df, keys, value_col)
        .filter(ends_at_or_after_midpoint & starts_at_or_before_midpoint)
        .groupBy(*keys)
        .agg(F.avg(F.col(value_col).cast("double")).alias("median"))
    )


def with_approx_rank(
    df: DataFrame, score_col: str, id_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` per key, by descending ``score_col`` to within about one percent.

    Closer scores are ordered by a hash of the unique ``id_col``, so ties can be split across blocks.
    """
    block_cols = [
        (-log_bucket(score_col)).alias("band"),
        F.shiftright(F.xxhash64(id_col), 58).alias("part"),
    ]
    sortable_df = df.withColumns(
        {"order": F.struct(*block_cols, id_col), "position": F.lit(1)}
    )
    return with_running_aggregates(
        sortable_df, keys, "order", {"position": F.sum}, F.struct(*block_cols)
    ).drop("order")

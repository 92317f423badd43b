"""Running aggregates and as-of lookups that avoid processing an entire key in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.times import MINUTE, slot
from showtally.operators.frames import filter_not_null, union_by_name

# Column name to ``F.sum``, ``F.min`` or ``F.max``: functions that can re-aggregate partial results.
AggregateFunctions = Mapping[str, Callable[[str], Column]]

# Each window partition holds five minutes of one key, giving about 100,000 blocks per key per year.
TIME_BLOCK = 5 * MINUTE


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggs: AggregateFunctions,
    block: Column | None = None,
    descending: bool = False,
) -> DataFrame:
    """Replace each column in ``aggs`` with its running aggregate per key, including ties.

    Each key is split into blocks of consecutive ``order_col`` values. Only the block totals are
    sorted per key; each block then starts from a seed row that aggregates all preceding blocks.
    ``block`` must be non-decreasing in ``order_col``; the default treats ``order_col`` as a
    timestamp. Rows with a null ``order_col`` are dropped.
    """
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first
    block = slot(order_col, TIME_BLOCK) if block is None else block
    blocked_df = filter_not_null(df, order_col).withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(preceding_blocks) for name, agg_fn in aggs.items()}
        )
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(sort_order(order_col))
    return (
        union_by_name(blocked_df, seeds)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in aggs.items()}
        )
        .filter(F.col(order_col).isNotNull())
        .drop("_block")
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: AggregateFunctions,
    ahead: bool = False,
) -> DataFrame:
    """For each distinct probe row, aggregate the events with its key at or before its time.

    With ``ahead``, events at or after that time are used instead. Both DataFrames must share the
    key and time column names, and ``events`` must contain the columns in ``aggs``. Rows with a null
    key or time are dropped. Probes and events are unioned and sorted, which avoids a range join.
    """
    combined_df = union_by_name(
        probes.withColumn("_probe", F.lit(True)), events.select(*keys, time_col, *aggs)
    )
    timeline = (
        filter_not_null(combined_df, *keys, time_col)
        .groupBy(*probes.columns, "_probe")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
    )
    return (
        with_running_aggregates(timeline, keys, time_col, aggs, descending=ahead)
        .filter("_probe")
        .drop("_probe")
    )

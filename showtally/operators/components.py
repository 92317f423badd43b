"""Connected components by graph contraction, based on Bögeholz, Brand and Todor (2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.salting import join_lookup, with_node_values
from showtally.workspace import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list, ignoring self-loops.

    In each iteration, every node picks as its leader the node with the lowest hash among itself and
    its neighbours, and nodes with the same leader are merged. Hashes are randomly ordered along any
    path, so the graph shrinks by a constant factor and the iteration count is logarithmic in its
    size. A high-degree node soon has the lowest hash in its neighbourhood and then absorbs all its
    neighbours in one iteration. Each component is labelled with the ID of one of its nodes.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = _select_leaders(edges)
        leader_mappings.append(leaders)
        edges = _normalize_edges(
            with_node_values(edges, leaders).select("value_a", "value_b").toDF("a", "b")
        )
    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        node_labels = leaders.toDF("node", "component")
        components = materialize_as_parquet(relabel_components(node_labels, components))
    return components


def relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap ``component`` with a two-column (old, new) mapping, keeping unmatched values."""
    joined = join_lookup(df, mapping.toDF("component", "_merged"), "component", "left")
    return joined.withColumn("component", F.coalesce("_merged", "component")).select(
        df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_as_parquet(
        ordered_edges.filter(F.col("a") != F.col("b")).distinct()
    )


def _select_leaders(edges: DataFrame) -> DataFrame:
    sort_key = F.struct(F.xxhash64("choice"), "choice")
    endpoints = F.explode(F.array("a", "b"))
    candidates = edges.withColumn("node", endpoints).withColumn("choice", endpoints)
    return materialize_as_parquet(
        candidates.groupBy("node").agg(F.min_by("choice", sort_key).alias("leader"))
    )

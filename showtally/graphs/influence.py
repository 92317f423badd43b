"""PageRank of hosts in the gift network."""

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.graphs.gift_network import HOST, BipartiteSide, gift_network
from showtally.sources.inputs import Sources
from showtally.workspace import materialize_as_parquet


def host_influence(
    gifts: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each host's PageRank as ``score``, with a relative error of at most ``tolerance``.

    The graph is bipartite, so each iteration propagates ranks from hosts to senders and back, and
    only host ranks are stored. It is also undirected, so the iteration matrix has real eigenvalues
    and heavy-ball momentum (Polyak, 1964) converges in about a third of the usual iterations.

    A host's ``floor`` is its rank after one iteration from all-zero ranks. Once every residual is
    at most ``tolerance`` times the host's floor, every relative error is at most ``tolerance``.
    """
    root = sqrt(1 - damping**2)
    step_size = 4 / (1 + root) ** 2
    momentum = ((1 - root) / (1 + root)) ** 2
    rank = F.col("rank")
    residual = F.col("stepped") - F.col("rank")
    initial_rank = rank / (1 - damping**2)
    initial_cols = {
        "floor": rank,
        "rank": initial_rank,
        "previous": initial_rank,
        "unsettled": F.lit(True),
    }
    update_cols = {
        "rank": rank + step_size * residual + momentum * (rank - F.col("previous")),
        "previous": rank,
        "unsettled": F.abs(residual) > tolerance * F.col("floor"),
    }
    with gift_network(gifts) as (senders, hosts):

        def run_iteration(ranks: DataFrame) -> DataFrame:
            return _propagate_ranks(
                _propagate_ranks(ranks, hosts, senders, damping),
                senders,
                hosts,
                damping,
            )

        state = materialize_as_parquet(
            run_iteration(hosts.nodes.withColumn("rank", F.lit(0))).withColumns(
                initial_cols
            )
        )
        while not state.filter("unsettled").isEmpty():
            propagated = run_iteration(state).select(HOST, rank.alias("stepped"))
            next_state = state.join(propagated, HOST).withColumns(update_cols)
            state = materialize_as_parquet(next_state.drop("stepped"))
    # Ranks average 1 over all nodes, and "previous" is the rank that passed the convergence check.
    score = F.col("previous") / max(1, senders.nodes.count() + hosts.nodes.count())
    return state.select(HOST, F.col("partners").alias("senders"), score.alias("score"))


def _propagate_ranks(
    ranks: DataFrame, src_side: BipartiteSide, dst_side: BipartiteSide, damping: float
) -> DataFrame:
    contributions = ranks.select(
        src_side.key, (F.col("rank") / F.col("weight")).alias("per_gift")
    )
    inflow = F.sum(F.col("gifts") * F.col("per_gift"))
    return (
        src_side.edges.join(contributions)
        .groupBy(dst_side.key)
        .agg(
            (1 - damping + damping * inflow).alias("rank"),
            F.sum("gifts").alias("weight"),
            F.count("*").alias("partners"),
        )
    )


def query_host_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's PageRank centrality in the sender-host graph."""
    return host_influence(Sources.parquet(spark, data_dir).gifts)

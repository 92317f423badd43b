"""Detect communities of hosts and senders by maximizing bipartite modularity (Barber, 2007).

Modularity is the fraction of gifts within communities minus the fraction expected by chance.
With the host labels fixed, each sender's best community can be chosen independently, and vice
versa. Single-node moves never merge two communities, so a merge step runs between label updates
(Liu and Murata, 2010). The algorithm is deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.graphs.gift_network import HOST, SENDER, BipartiteSide, gift_network
from showtally.operators.frames import union_by_name
from showtally.operators.ranking import top_k
from showtally.operators.salting import SaltedFrame, reshuffle_for_skew_join
from showtally.sources.inputs import Sources
from showtally.workspace import materialize_as_parquet

MIN_GAIN = 0.002


def detect_fan_communities(gifts: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each host and sender with its ``community``, total ``gifts`` and ``gifts_inside``.

    A community is identified by its lowest host id. The search stops when an iteration improves
    modularity by less than ``min_gain``.
    """
    with gift_network(gifts) as (senders, hosts):
        return materialize_as_parquet(
            _community_members(*_optimize_modularity(senders, hosts, min_gain))
        )


def detect_host_communities(gifts: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return the ``community`` label of each host, omitting senders."""
    with gift_network(gifts) as (senders, hosts):
        _, host_labels = _optimize_modularity(senders, hosts, min_gain)
        return host_labels.select(HOST, "community")


def _optimize_modularity(
    senders: BipartiteSide, hosts: BipartiteSide, min_gain: float
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled edges and host labels of the best community assignment found."""
    total_gifts = hosts.nodes.agg(F.sum("weight")).first()[0] or 1
    host_labels = hosts.nodes.withColumn("community", F.col(HOST))
    modularity = -1.0
    while True:
        sender_labels = _assign_best_communities(
            senders, hosts, host_labels, total_gifts
        )
        host_edges = hosts.edges.join(
            host_labels.select(HOST, F.col("community").alias("receiving"))
        )
        sender_communities = sender_labels.select(
            SENDER, F.col("community").alias("giving")
        )
        labelled_edges = senders.edges.like(host_edges).join(sender_communities)
        flows = materialize_as_parquet(
            labelled_edges.groupBy("giving", "receiving").agg(
                F.sum("gifts").alias("gifts")
            )
        )
        volumes = materialize_as_parquet(_community_volumes(flows, total_gifts))
        gain = _modularity(volumes) - modularity
        if gain > 0:
            best = (labelled_edges, host_labels)
            modularity = modularity + gain
        if gain < min_gain:
            return best
        merged = SaltedFrame(sender_labels, "community").join(
            _find_merges(flows, volumes, total_gifts), "left"
        )
        merged = merged.withColumn("community", F.coalesce("partner", "community"))
        host_labels = _assign_best_communities(hosts, senders, merged, total_gifts)


def _assign_best_communities(
    side: BipartiteSide,
    fixed_side: BipartiteSide,
    fixed_labels: DataFrame,
    total_gifts: int,
) -> DataFrame:
    """Assign each node of ``side`` to the community maximizing its actual minus expected gifts."""
    shares = fixed_labels.groupBy("community").agg(
        (F.sum("weight") / total_gifts).alias("share")
    )
    candidates = (
        fixed_side.edges.join(fixed_labels.select(fixed_side.key, "community"))
        .groupBy(side.key, "community")
        .agg(F.sum("gifts").alias("gifts"))
        .join(side.nodes, side.key)
        .join(reshuffle_for_skew_join(shares), "community")
    )
    excess = F.col("gifts") - F.col("weight") * F.col("share")
    assignments = top_k(candidates, [side.key], [excess.desc(), "community"], 1)
    return materialize_as_parquet(assignments.select(side.key, "weight", "community"))


def _modularity(volumes: DataFrame) -> float:
    return volumes.selectExpr("sum(inside - given * received)").first()[0] or 0.0


def _community_volumes(flows: DataFrame, total_gifts: int) -> DataFrame:
    """Return each community's sent, received and internal gifts as fractions of all gifts."""
    internal_gifts = F.when(F.col("giving") == F.col("receiving"), F.col("gifts"))
    endpoints = union_by_name(
        flows.select("giving", "gifts", internal_gifts).toDF(
            "community", "given", "inside"
        ),
        flows.select("receiving", "gifts").toDF("community", "received"),
    )
    shares = (
        (F.sum(name) / total_gifts).alias(name)
        for name in ("given", "received", "inside")
    )
    return endpoints.groupBy("community").agg(*shares).fillna(0.0)


def _find_merges(flows: DataFrame, volumes: DataFrame, total_gifts: int) -> DataFrame:
    """Map each ``community`` to its best ``partner``, if that is larger and not itself moving."""
    cross_flows = flows.filter(F.col("giving") != F.col("receiving"))
    partner_volumes = volumes.toDF(
        "partner", "partner_given", "partner_received", "partner_inside"
    )
    candidates = (
        cross_flows.union(cross_flows.select("receiving", "giving", "gifts"))
        .groupBy(
            F.col("giving").alias("community"), F.col("receiving").alias("partner")
        )
        .agg((F.sum("gifts") / total_gifts).alias("exchanged"))
        .join(volumes, "community")
        .join(partner_volumes, "partner")
        .withColumn(
            "gain",
            F.expr("exchanged - (given * partner_received + received * partner_given)"),
        )
    )
    size = F.expr("given + received")
    partner_size = F.expr("partner_given + partner_received")
    has_higher_id = F.col("community") > F.col("partner")
    is_smaller = (size < partner_size) | ((size == partner_size) & has_higher_id)
    best_partners = top_k(
        candidates.filter("gain > 0"), ["community"], [F.desc("gain"), "partner"], 1
    )
    proposals = materialize_as_parquet(
        best_partners.filter(is_smaller).select("community", "partner")
    )
    return proposals.join(
        proposals.select(F.col("community").alias("partner")), "partner", "left_anti"
    )


def _community_members(labelled_edges: DataFrame, host_labels: DataFrame) -> DataFrame:
    internal_gifts = F.when(
        F.col("giving") == F.col("receiving"), F.col("gifts")
    ).otherwise(0)

    def aggregate_members(kind: str, member_col: str, label_col: str) -> DataFrame:
        return labelled_edges.groupBy(
            F.lit(kind).alias("kind"),
            F.col(member_col).cast("string").alias("member"),
            F.col(label_col).alias("label"),
        ).agg(
            F.sum("gifts").alias("gifts"), F.sum(internal_gifts).alias("gifts_inside")
        )

    community_ids = host_labels.groupBy(F.col("community").alias("label")).agg(
        F.min(HOST).alias("community")
    )
    return (
        union_by_name(
            aggregate_members("host", HOST, "receiving"),
            aggregate_members("sender", SENDER, "giving"),
        )
        .join(reshuffle_for_skew_join(community_ids), "label")
        .select("kind", "member", "community", "gifts", "gifts_inside")
    )


def query_fan_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts and senders into communities whose gifts are mostly internal."""
    return detect_fan_communities(Sources.parquet(spark, data_dir).gifts)

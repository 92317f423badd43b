"""Recommend new hosts to gift senders based on the communities of hosts they have sent gifts to.

Communities are detected from all gifts without enumerating host pairs. The ranking within a
community is the same for every sender, so candidates come from the top of a few shared rankings.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.functions.times import timestamp_lit
from showtally.graphs.communities import detect_host_communities
from showtally.graphs.gift_network import HOST, SENDER
from showtally.models.training import EvaluationResult
from showtally.operators.frames import filter_not_null
from showtally.operators.ranking import with_approx_rank, top_k
from showtally.operators.salting import SaltedFrame, join_lookup
from showtally.sources.inputs import Sources
from showtally.workspace import materialize_as_parquet

# Number of days over which a gift's recency weight decays to 1/e.
_DECAY_DAYS = 14
# Smoothing term added to total demand so that tiny communities do not get overconfident shares.
_SHRINKAGE = 10
# Weight of the global popularity prior, as a pseudo-count of hosts known to the sender.
_POPULARITY_WEIGHT = 1.0


def recommend_hosts(gifts: DataFrame, cutoff: date, k: int = 10) -> EvaluationResult:
    """Recommend ``k`` new hosts per sender from pre-cutoff gifts and evaluate on the rest.

    A host's score is its share of recent demand in its community, multiplied by the number of hosts
    the sender has sent gifts to in that community, plus its share of overall recent demand.
    """
    gifts = filter_not_null(gifts, SENDER, HOST)
    train_gifts = gifts.filter(F.col("send_time") < timestamp_lit(cutoff))
    recency = F.exp(-F.datediff(F.lit(cutoff), F.max("send_time")) / _DECAY_DAYS)
    edges = materialize_as_parquet(
        train_gifts.groupBy(SENDER, HOST).agg(recency.alias("recency"))
    )
    # Each host is in two rankings: its community's and the global one, keyed by an empty array.
    ranking_key = F.explode(F.array(F.array("community"), F.array()))
    keyed_edges = join_lookup(
        edges, detect_host_communities(train_gifts), HOST
    ).withColumn("chart", ranking_key)
    rankings = _build_host_rankings(keyed_edges)
    # A ranking's top k new hosts are within its first k + known_hosts positions, so enough
    # candidates remain after known hosts are excluded.
    positions = F.explode(F.sequence(F.lit(1), F.col("known_hosts") + k))
    candidate_positions = (
        keyed_edges.groupBy(SENDER, "chart")
        .agg(F.count("*").alias("known_hosts"))
        .withColumn("position", positions)
        .select(SENDER, "known_hosts", F.struct("chart", "position").alias("entry"))
    )
    score = F.col("known_hosts") * F.col("share") + _POPULARITY_WEIGHT * F.col(
        "popularity"
    )
    scored_candidates = (
        join_lookup(candidate_positions, rankings, "entry")
        .groupBy(SENDER, HOST)
        .agg(F.round(F.max(score), 12).alias("score"))
        .join(edges, [SENDER, HOST], "left_anti")
    )
    top_candidates = top_k(scored_candidates, [SENDER], [F.desc("score"), HOST], k)
    recommendations = materialize_as_parquet(
        top_candidates.select(SENDER, "place", HOST, "score")
    )
    test_gifts = gifts.filter(F.col("send_time") >= timestamp_lit(cutoff))
    return EvaluationResult(
        recommendations, _compute_hit_rate(recommendations, test_gifts, edges, rankings)
    )


def _build_host_rankings(keyed_edges: DataFrame) -> DataFrame:
    """Return the host, demand ``share`` and global ``popularity`` of each ranking ``entry``."""
    # Penalise inactive hosts beyond the decay already applied to each sender's recency weight.
    demand = F.sum("recency") * F.max("recency") ** 2
    host_demand = materialize_as_parquet(
        keyed_edges.groupBy("chart", HOST).agg(demand.alias("demand"))
    )
    totals = host_demand.groupBy("chart").agg(
        (F.sum("demand") + _SHRINKAGE).alias("total")
    )
    is_global = F.size("chart") == 0
    global_demand = totals.filter(is_global).select("total").scalar()
    entries = SaltedFrame(
        with_approx_rank(host_demand, "demand", HOST, ["chart"]), "chart", host_demand
    ).join(totals)
    return materialize_as_parquet(
        entries.select(
            F.struct("chart", "position").alias("entry"),
            HOST,
            F.when(is_global, 0.0)
            .otherwise(F.col("demand") / F.col("total"))
            .alias("share"),
            (F.col("demand") / global_demand).alias("popularity"),
        )
    )


def _compute_hit_rate(
    recommendations: DataFrame,
    test_gifts: DataFrame,
    edges: DataFrame,
    hosts: DataFrame,
) -> dict:
    """Compute the hit rate over senders with a test gift to a ranked host that is new to them."""
    new_edges = (
        test_gifts.select(SENDER, HOST)
        .distinct()
        .join(edges, [SENDER, HOST], "left_anti")
        .join(hosts, HOST, "left_semi")
    )
    by_sender = new_edges.join(recommendations, [SENDER, HOST], "left").groupBy(SENDER)
    metrics = by_sender.agg(F.min("place").alias("place")).agg(
        F.count("*").alias("testable_senders"),
        F.count("place").alias("hits"),
        safe_divide(F.count("place"), F.count("*")).alias("hit_rate"),
    )
    return metrics.first().asDict()


def query_host_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Recommend to each sender ten hosts they have not yet sent a gift to."""
    gifts = Sources.parquet(spark, data_dir).gifts
    return recommend_hosts(gifts, cutoff).report("host-recommendations")

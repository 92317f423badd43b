"""Exact top-k similarity search over hosts, using the Jaccard index of their sender sets.

Enumerating a sender's host pairs is quadratic in its degree, so it is done only for low-degree
senders. A few seed candidates per host are then scored, and the k-th best score becomes a lower
bound for all other candidates. High-degree senders (``is_wide``) are searched only where that
bound is still reachable:

- Prefix filter: a host's high-degree senders are probed rarest first, until too few remain.
- Size filter: a sender's hosts are banded by audience size, and oversized bands are skipped.
- Among hosts with identical high-degree senders, only the smallest are indexed, as they score best.
- The remainder is joined in blocks, and a 64-bit sender signature prunes most of those pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.graphs.gift_network import HOST, SENDER, gift_edges
from showtally.operators.frames import union_by_name
from showtally.operators.ranking import top_k
from showtally.operators.running import with_running_aggregates
from showtally.operators.salting import SaltedFrame, join_lookup
from showtally.sources.inputs import Sources
from showtally.workspace import materialize_as_parquet

# Host limits per low-degree sender and per join block. They affect performance, not results.
MAX_LOW_DEGREE = 64
_BLOCK_HOSTS = 256


def find_similar_hosts(
    edges: DataFrame,
    k: int = 5,
    min_shared: int = 2,
    max_low_degree: int = MAX_LOW_DEGREE,
) -> DataFrame:
    """Return each host's ``k`` most similar hosts that share at least ``min_shared`` senders."""
    edges = _annotate_edges(
        materialize_as_parquet(edges.select(SENDER, HOST)), max_low_degree
    )
    low_degree_pairs = _low_degree_pairs(edges.filter("NOT is_wide"))
    high_degree_edges = _rank_high_degree_senders(edges.filter("is_wide"), k)

    def select_top_matches(pairs: DataFrame) -> DataFrame:
        scored = _add_high_degree_overlap(pairs, high_degree_edges).filter(
            F.col("shared") >= min_shared
        )
        return top_k(scored, ["host"], [_ranking_key(F.col("shared")).desc()], k)

    low_degree_seeds = top_k(
        low_degree_pairs, ["host"], [_ranking_key(_max_shared_senders()).desc()], 2 * k
    )
    bounds = select_top_matches(
        union_by_name(low_degree_seeds, _seed_candidate_pairs(high_degree_edges, k))
    ).filter(F.col("place") == k)
    bounds = materialize_as_parquet(
        bounds.select("host", _ranking_key(F.col("shared")).alias("bound"))
    )
    candidates = union_by_name(
        join_lookup(low_degree_pairs, bounds, "host", "left"),
        _high_degree_pairs(
            join_lookup(high_degree_edges, bounds, "host", "left"),
            high_degree_edges,
            min_shared,
        ),
    )
    can_meet_bound = F.isnull("bound") | (
        _ranking_key(_max_shared_senders()) >= F.col("bound")
    )
    return select_top_matches(
        candidates.filter((_max_shared_senders() >= min_shared) & can_meet_bound)
    ).select(
        F.col("host.id").alias(HOST),
        "place",
        F.col("other.id").alias("other_id"),
        F.col("shared").alias("shared_senders"),
        _ranking_key(F.col("shared"))["jaccard"].alias("jaccard"),
    )


def _jaccard(overlap: Column, other_audience: Column) -> Column:
    return F.try_divide(overlap, F.col("host.audience") + other_audience - overlap)


def _ranking_key(overlap: Column) -> Column:
    """Build the sort key for a host's candidates: Jaccard index, with ties going to the lower id."""
    jaccard = _jaccard(overlap, F.col("other.audience"))
    return F.struct(
        jaccard.alias("jaccard"), F.bitwise_not("other.id").alias("lowness")
    )


def _max_shared_senders() -> Column:
    """Return a pair's low-degree overlap (``shared``) plus its maximum high-degree overlap."""

    def overlap_upper_bound(left: Column, right: Column) -> Column:
        return left["wide"] - F.bit_count(
            left["bits"].bitwiseAND(F.bitwise_not(right["bits"]))
        )

    host, other = F.col("host"), F.col("other")
    return F.col("shared") + F.least(
        overlap_upper_bound(host, other), overlap_upper_bound(other, host)
    )


def _annotate_edges(edges: DataFrame, max_low_degree: int) -> DataFrame:
    """Add the sender degree (``reach``) and a ``host`` struct, dropping single-host senders.

    The struct holds the ``audience`` size, ``id``, high-degree sender count (``wide``) and a 64-bit
    signature of those senders (``bits``). ``class`` identifies their set by two independent hashes.
    """
    senders = edges.groupBy(SENDER).agg(F.count("*").alias("reach"))
    senders = senders.withColumn("is_wide", F.col("reach") > max_low_degree)
    edges = materialize_as_parquet(SaltedFrame(edges, SENDER).join(senders))

    def mask_low_degree(value: Column) -> Column:
        return F.when(F.col("is_wide"), value).otherwise(0)

    host_struct = F.struct(
        F.count("*").alias("audience"),
        F.col(HOST).alias("id"),
        F.count_if("is_wide").alias("wide"),
        F.bit_or(mask_low_degree(F.expr(f"shiftleft(1L, hash({SENDER}) & 63)"))).alias(
            "bits"
        ),
    )
    set_hashes = (
        F.bit_xor(mask_low_degree(F.xxhash64(F.lit(seed), SENDER))) for seed in (1, 2)
    )
    hosts = edges.groupBy(HOST).agg(
        host_struct.alias("host"), F.array(*set_hashes).alias("class")
    )
    return materialize_as_parquet(
        SaltedFrame(edges.filter(F.col("reach") > 1), HOST).join(hosts)
    )


def _low_degree_pairs(edges: DataFrame) -> DataFrame:
    other_edges = edges.select(SENDER, F.col("host").alias("other"))
    pairs = edges.join(other_edges, SENDER).filter("host.id != other.id")
    return materialize_as_parquet(
        pairs.groupBy("host", "other").agg(F.count("*").alias("shared"))
    )


def _rank_high_degree_senders(edges: DataFrame, k: int) -> DataFrame:
    """Rank each host's high-degree senders rarest first, and flag indexed hosts as ``is_listed``.

    ``rest`` is the suffix length and ``path`` is the prefix hash, both including the current sender.
    """
    sort_key = F.struct("reach", F.hash(SENDER).alias("hash"), SENDER)
    input_cols = {"order": sort_key, "place": F.lit(1), "path": F.hash(SENDER)}
    block = F.struct("order.reach", F.shiftright("order.hash", 26))
    aggregates = {"place": F.sum, "path": F.sum}
    suffix_length = (F.col("host.wide") - F.col("place") + 1).alias("rest")
    ranked = with_running_aggregates(
        edges.withColumns(input_cols), [HOST], "order", aggregates, block
    )
    ranked = ranked.select(SENDER, "host", suffix_length, "path")
    # Index k + 1 hosts per class, because one of them may be a self-match.
    indexed = top_k(
        edges.select("class", "host").distinct(), ["class"], ["host"], k + 1
    )
    indexed = materialize_as_parquet(
        indexed.select("host", F.lit(True).alias("is_listed"))
    )
    return materialize_as_parquet(join_lookup(ranked, indexed, "host", "left"))


def _seed_candidate_pairs(high_degree_edges: DataFrame, k: int) -> DataFrame:
    """Pair each host with the smallest hosts sharing its longest high-degree sender prefixes."""
    smallest_hosts = top_k(
        high_degree_edges.filter("is_listed"), ["path"], ["host"], k + 1
    )
    hosts_by_prefix = smallest_hosts.groupBy("path").agg(
        F.collect_list("host").alias("others")
    )
    prefix_matches = SaltedFrame(high_degree_edges, "path").join(
        hosts_by_prefix.filter(F.size("others") > k)
    )
    longest_matches = top_k(prefix_matches, ["host"], ["rest"], 2)
    pairs = longest_matches.select(
        "host", F.explode("others").alias("other"), F.lit(0).alias("shared")
    )
    return pairs.filter("host.id != other.id")


def _high_degree_pairs(
    probes: DataFrame, high_degree_edges: DataFrame, min_shared: int
) -> DataFrame:
    """Return pairs that can meet the bound if the matched sender is the rarest one they share."""
    has_enough_senders = F.col("rest") >= min_shared
    band = F.struct(SENDER, F.floor(F.log2("host.audience")).alias("size")).alias(
        "band"
    )
    indexed = high_degree_edges.filter(has_enough_senders & F.col("is_listed")).select(
        band, "host", "rest"
    )
    indexed = indexed.toDF("band", "other", "other_rest")
    bands = materialize_as_parquet(
        indexed.groupBy("band").agg(
            F.min("other.audience").alias("smallest"),
            F.max("other_rest").alias("longest"),
            F.ceil(F.count("*") / _BLOCK_HOSTS).alias("blocks"),
        )
    )

    def can_meet_bound(other_suffix_col: str, other_audience_col: str) -> Column:
        max_overlap = F.least("rest", other_suffix_col)
        max_jaccard = _jaccard(max_overlap, F.greatest(other_audience_col, max_overlap))
        return F.isnull("bound") | (max_jaccard >= F.col("bound.jaccard"))

    blocked = SaltedFrame(indexed, "band").join(bands.select("band", "blocks"))
    blocked = blocked.withColumn(
        "block", F.pmod(F.xxhash64("other.id"), "blocks")
    ).drop("blocks")
    return (
        SaltedFrame(probes.filter(has_enough_senders), SENDER, high_degree_edges)
        .join(bands.withColumn(SENDER, F.col("band")[SENDER]))
        .filter(can_meet_bound("longest", "smallest"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(blocked.hint("shuffle_hash"), ["band", "block"])
        .filter(
            (F.col("host.id") != F.col("other.id"))
            & can_meet_bound("other_rest", "other.audience")
        )
        .select("host", "other", "bound", F.lit(0).alias("shared"))
    )


def _add_high_degree_overlap(
    pairs: DataFrame, high_degree_edges: DataFrame
) -> DataFrame:
    """Add each pair's common high-degree senders to ``shared``, probing from the smaller set."""
    pairs = pairs.groupBy("host", "other").agg(F.max("shared").alias("shared"))
    has_fewer = F.col("host.wide") <= F.col("other.wide")
    join_keys = {
        "fewer": F.when(has_fewer, F.col("host.id")).otherwise(F.col("other.id")),
        "more": F.when(has_fewer, F.col("other.id")).otherwise(F.col("host.id")),
    }
    pairs = materialize_as_parquet(pairs.withColumns(join_keys))
    edges = high_degree_edges.select(SENDER, "host.id")
    common_senders = (
        SaltedFrame(pairs, "fewer")
        .join(edges.toDF(SENDER, "fewer"))
        .join(edges.toDF(SENDER, "more"), [SENDER, "more"], "left_semi")
        .withColumn("shared", F.lit(1))
    )
    return (
        union_by_name(pairs, common_senders)
        .groupBy("host", "other")
        .agg(F.sum("shared").alias("shared"))
    )


def query_similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's five most similar hosts by sender overlap."""
    return find_similar_hosts(gift_edges(Sources.parquet(spark, data_dir).gifts))

"""Candidate pair generation for documents whose posting lists are too long to self-join.

These are large clusters of near-duplicates, and documents dominated by a common passage. They are
matched exactly, on their full shingle sets, using prefix and positional filtering (Xiao et al.,
2008). With shingles ordered by ascending document frequency, similar sets share a shingle in their
prefixes, and its position gives an upper bound on their overlap.

Each document containing a prefix shingle is first compared only with that shingle's center
document, which connects nearly all matches. After that, only documents in different connected
components remain to be compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.llm.groups import with_group_aggregates
from showtally.llm.likeness import SimilarityConfig
from showtally.operators.components import relabel_components
from showtally.workspace import materialize_as_parquet

_POSTINGS_PER_BLOCK = 256


def prefix_shingles(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return postings for each ``shingle`` that could be the rarest one shared by a matching pair.

    ``holder`` (the posting) and ``centre`` are structs of ``rarer`` (the number of rarer shingles
    in the set), ``size`` and ``node``. The center is the shingle's posting with the lowest ``rarer``.
    """
    postings = shingle_sets.select("node", F.size("shingles"), F.explode("shingles"))
    postings = postings.toDF("node", "size", "shingle")
    with_doc_freq = with_group_aggregates(
        postings, "shingle", ["node"], holders=F.count("*")
    )
    position = (
        F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
        - 1
    )
    prefixes = materialize_as_parquet(
        with_doc_freq.withColumn("rarer", position)
        .filter(F.col("holders") > 1)
        .filter(similarity.reaches(F.col("size") - F.col("rarer"), F.col("size")))
        .select("shingle", F.struct("rarer", "size", "node").alias("holder"))
    )
    with_centers = with_group_aggregates(
        prefixes,
        "shingle",
        ["holder"],
        centre=F.min("holder"),
        smallest=F.min("holder.size"),
    )
    # Lower bound on the union: any match adds its rarer shingles and is no smaller than `smallest`.
    max_overlap = F.col("holder.size") - F.col("holder.rarer")
    min_union = F.col("holder.size") + F.greatest(
        "centre.rarer", F.col("smallest") - max_overlap
    )
    return materialize_as_parquet(
        with_centers.filter(similarity.reaches(max_overlap, min_union)).drop("smallest")
    )


def center_candidate_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each posting with its shingle's center, if the pair passes the positional filter."""
    return prefixes.filter(
        _passes_positional_filter(F.col("holder"), F.col("centre"), similarity)
    ).select(F.col("holder.node").alias("a"), F.col("centre.node").alias("b"))


def cross_component_pairs(
    prefixes: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs that span two components, ``component_a`` and ``component_b``.

    At least one side of each pair is outside the component of the shingle's center. Only those few
    postings are joined to the shingle's posting list, which is split into blocks to limit skew.
    """
    labelled = relabel_components(
        prefixes.withColumn("component", F.col("holder.node")), components
    )
    labelled = with_group_aggregates(
        labelled.drop("centre"),
        "shingle",
        ["holder"],
        central=F.min_by("component", "holder"),
        mixed=F.min("component") != F.max("component"),
        blocks=F.ceil(F.count("*") / _POSTINGS_PER_BLOCK),
    )
    labelled = materialize_as_parquet(labelled.filter("mixed"))
    outside_postings = labelled.filter(F.col("component") != F.col("central")).select(
        "shingle",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("holder").alias("outsider"),
        F.col("component").alias("outside"),
    )
    # Pairs with both sides outside the center's component appear in both orders, so keep only one.
    is_canonical = (F.col("component") == F.col("central")) | (
        F.col("component") < F.col("outside")
    )
    return (
        labelled.withColumn("block", F.pmod(F.xxhash64("holder.node"), F.col("blocks")))
        .join(outside_postings, ["shingle", "block"])
        .filter(
            is_canonical
            & _passes_positional_filter(F.col("holder"), F.col("outsider"), similarity)
        )
        .select("holder.node", "outsider.node", "component", "outside")
        .toDF("a", "b", "component_a", "component_b")
        .distinct()
    )


def _passes_positional_filter(
    a: Column, b: Column, similarity: SimilarityConfig
) -> Column:
    """Test whether two postings can reach the threshold, assuming they share no rarer shingle."""
    max_overlap = F.least(a["size"] - a["rarer"], b["size"] - b["rarer"])
    return (a["node"] != b["node"]) & similarity.reaches(
        max_overlap, a["size"] + b["size"] - max_overlap
    )

"""Group near-duplicate documents using MinHash with bottom-k sketches.

1. Hash all shingles with one hash function, and keep each document's smallest hashes as its sketch.
   Documents with identical shingle sets are deduplicated to one representative for later steps.
2. Build an inverted index keyed by each sketch hash and its successor. Without the successor, the
   posting list of a common phrase would grow with the corpus.
3. Generate candidate pairs and overlap counts from short posting lists. Estimate each pair's
   similarity from its union sketch, and verify the remaining pairs on their full shingle sets.
4. Delegate documents that could match through long posting lists alone to ``crowds``, which is
   exact and avoids enumerating all pairs within a group.

Texts are read twice, and full shingle sets are stored only for documents that need verification.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.llm.corpus import (
    document_key,
    filter_by_keys,
    select_keyed_texts,
    read_table,
)
from showtally.llm.crowds import (
    center_candidate_pairs,
    prefix_shingles,
    cross_component_pairs,
)
from showtally.llm.groups import with_group_aggregates
from showtally.llm.likeness import SimilarityConfig
from showtally.operators.components import connected_components, relabel_components
from showtally.operators.frames import union_by_name
from showtally.operators.salting import broadcast_if_small
from showtally.workspace import materialize_as_parquet


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. Null texts and texts without words never match. Matching uses only the
    text, so duplicate rows get identical results. ``component_id`` is null only if all ids in the
    group are null. Texts are never truncated, and an empty input returns no rows.
    """
    components = _assign_components(documents, config)
    return with_group_aggregates(
        components, "component", ["node"], first=F.min("key.doc_id")
    ).select(
        "key.doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.col("first").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, with all its columns.

    Null ids sort last. Ties are broken by row hash, so the result does not depend on row order.
    Texts without words belong to no group and are always kept.
    """
    sort_key = F.struct(F.isnull("key.doc_id"), "key", "node")
    ranked = with_group_aggregates(
        _assign_components(documents, config),
        "component",
        ["node"],
        best=F.min(sort_key),
    )
    duplicate_keys = materialize_as_parquet(
        ranked.filter(F.col("node") != F.col("best.node"))
        .select("key", (F.col("key") == F.col("best.key")).alias("ties_with_best"))
        .distinct()
    )
    unique_rows = filter_by_keys(documents, duplicate_keys, "anti")
    if duplicate_keys.filter("ties_with_best").isEmpty():
        return unique_rows
    tied_rows = filter_by_keys(
        documents, duplicate_keys.filter("ties_with_best"), "semi"
    )
    tied_rows = tied_rows.select(document_key(tied_rows), F.struct("*")).toDF(
        "key", "row"
    )
    selected_rows = tied_rows.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_rows.union(selected_rows.select("row.*"))


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, shingle set ``size``, ``node`` id and ``component`` id."""
    sketches = _build_sketches(documents, config)
    non_empty = sketches.filter(F.col("size") > 0)
    exact_duplicates = with_group_aggregates(
        non_empty, "digest", ["node"], first=F.min("node"), n=F.count("*")
    )
    exact_duplicates = materialize_as_parquet(
        exact_duplicates.filter("n > 1 AND node != first").select("node", "first")
    )
    postings = _build_postings(
        non_empty.join(broadcast_if_small(exact_duplicates), "node", "anti"), config
    )
    overlaps = materialize_as_parquet(_find_candidate_pairs(postings, config))
    candidates = materialize_as_parquet(
        config.plausible(overlaps, sketches.select("node", "sketch"))
    )

    candidate_nodes = candidates.select(F.explode(F.array("a", "b")).alias("node"))
    nodes_to_verify = union_by_name(
        candidate_nodes, postings.filter("crowded").select("node", "crowded")
    )
    node_shingles = _load_shingle_sets(documents, sketches, nodes_to_verify, config)
    shingle_sets = node_shingles.select("node", "shingles")
    prefixes = prefix_shingles(node_shingles.filter("crowded"), config)
    pairs = materialize_as_parquet(
        union_by_name(candidates, center_candidate_pairs(prefixes, config)).distinct()
    )
    initial_components = connected_components(config.confirmed(pairs, shingle_sets))
    remaining_pairs = materialize_as_parquet(
        cross_component_pairs(prefixes, initial_components, config)
    )
    merged_components = connected_components(
        config.confirmed(remaining_pairs, shingle_sets).drop("a", "b")
    )

    assignments = sketches.select(
        "key", "size", "node", F.col("node").alias("component")
    )
    for mapping in (exact_duplicates, initial_components, merged_components):
        assignments = relabel_components(assignments, mapping)
    return assignments


def _build_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's sketch and 128-bit set ``digest``, materialized to keep ``node`` stable."""
    shingle_sets = select_keyed_texts(documents).select(
        "key", config.shingles(F.col("text")).alias("set")
    )
    digest_halves = (
        F.xxhash64(F.lit(half), "set").alias(half) for half in ("high", "low")
    )
    return materialize_as_parquet(
        shingle_sets.select(
            "key",
            F.monotonically_increasing_id().alias("node"),
            F.size("set").alias("size"),
            F.struct(*digest_halves).alias("digest"),
            F.slice("set", 1, config.sketch_size).alias("sketch"),
        )
    )


def _build_postings(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the shared posting lists, keeping documents that appear in enough of them to match.

    A document is flagged ``crowded`` if its long lists alone meet that minimum. Every matching pair
    therefore either shares a short list or has the flag on both documents.
    """
    hashes, next_hashes = (
        F.slice("sketch", start, F.size("sketch") - 1) for start in (1, 2)
    )
    list_keys = F.zip_with(
        hashes, next_hashes, lambda value, next_value: F.xxhash64(value, next_value)
    )
    postings = sketches.select("node", "size", F.explode(list_keys).alias("list"))
    shared_postings = with_group_aggregates(
        postings, "list", ["node"], length=F.count("*")
    ).filter("length > 1")
    node_window = Window.partitionBy("node")
    min_lists = config.least_lists(F.col("size"))
    num_long_lists = F.count_if(F.col("length") > config.short_list).over(node_window)
    return materialize_as_parquet(
        shared_postings.withColumns(
            {"lists": F.count("*").over(node_window), "long_lists": num_long_lists}
        )
        .filter(F.col("lists") >= min_lists)
        .withColumn("crowded", F.col("long_lists") >= min_lists)
    )


def _find_candidate_pairs(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Self-join the short posting lists to find pairs that may share enough lists in total."""
    short_postings = postings.filter(F.col("length") <= config.short_list)
    short_postings = short_postings.select(
        "list", F.struct("node", "size", "long_lists", "crowded")
    )
    min_size = F.least("a.size", "b.size")
    max_size = F.greatest("a.size", "b.size")
    max_shared_lists = F.col("count") + F.least("a.long_lists", "b.long_lists")
    return (
        short_postings.toDF("list", "a")
        .join(short_postings.toDF("list", "b"), "list")
        .filter("a.node < b.node AND NOT (a.crowded AND b.crowded)")
        .filter(config.reaches(min_size, max_size))
        .groupBy("a", "b")
        .count()
        .filter(max_shared_lists >= config.least_lists(max_size))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )


def _load_shingle_sets(
    documents: DataFrame,
    sketches: DataFrame,
    nodes_to_verify: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the full ``shingles`` set and the ``crowded`` flag for each node to verify."""
    nodes = nodes_to_verify.groupBy("node").agg(
        (F.count("crowded") > 0).alias("crowded")
    )
    keys = materialize_as_parquet(nodes.join(sketches.select("node", "key"), "node"))
    texts = (
        select_keyed_texts(documents)
        .join(broadcast_if_small(keys), "key")
        .drop("key")
        .distinct()
    )
    shingles = config.shingles(F.col("text")).alias("shingles")
    return materialize_as_parquet(texts.select("node", "crowded", shingles))


def query_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group, using 80% Jaccard similarity on two-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, SimilarityConfig(shingle_words=2))

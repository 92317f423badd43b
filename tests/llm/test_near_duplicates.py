"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from showtally.llm.crowds import (
    center_candidate_pairs,
    prefix_shingles,
    cross_component_pairs,
)
from showtally.llm.groups import with_group_aggregates
from showtally.llm.likeness import SimilarityConfig
from showtally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from showtally.operators.components import connected_components
from showtally.operators.salting import BROADCAST_ROWS_OPTION, HOT_KEY_ROWS_OPTION
from showtally.workspace import materialize_as_parquet
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    split_ascii_words,
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
    generate_text,
    words,
)


def brute_force_clusters(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = split_ascii_words(text)
        starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else ()
        shingles[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (n, len(shingles[n]), min(group), n == min(group))
        for n, group in groups.items()
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def make_borderline_corpus():
    """Build pairs, chains and large clusters with similarities on both sides of the threshold."""
    rng, texts = Random(7), []
    for size in (6, 12, 30, 70, 200, 600) * 6:
        original = words(rng, size)
        texts.append(original)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, size // 9 + 1))
            for _ in range(2)
        ]
    for size in (20, 120):
        original = words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, size // 7))
            for _ in range(60)
        ]
    shared_prefix = words(rng, 80)
    long_text = words(rng, 400)
    texts += [shared_prefix + words(rng, rng.randint(5, 90)) for _ in range(80)]
    texts += [long_text[start : start + 100] for start in rng.sample(range(300), 50)]
    texts += [rng.choices("abc", k=rng.randint(1, 9)) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(("size", "short_list"), [(2, 8), (2, 1), (5, 1000)])
def test_groups_match_brute_force_for_each_strategy(
    spark, set_option, size, short_list
):
    if short_list == 1:
        set_option(BROADCAST_ROWS_OPTION, 0)
        set_option(HOT_KEY_ROWS_OPTION, 20)
    rows = make_borderline_corpus()
    result = find_near_duplicate_groups(
        create_df(spark, rows), SimilarityConfig(size, short_list=short_list)
    )
    assert_rows_equal(result, brute_force_clusters(rows, size))


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    texts = ["a b c d e", "A\tB\nC\x0bD\x0cE\rF", "p q r s", "p q r s t"]
    texts += ["É", "é", "x", "X", "", " "]
    rows = [*enumerate(texts), (10, None), (None, "x"), (None, "alone"), (6, "x")]
    result = find_near_duplicate_groups(
        add_conflicting_columns(create_df(spark, rows)), SimilarityConfig(2)
    )
    expected = [
        (0, 4, 0),
        (1, 5, 0),
        (2, 3, 2),
        (3, 4, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 6),
    ]
    expected += [(6, 1, 6), (7, 1, 6), (None, 1, 6), (None, 1, None)]
    expected += [(8, 0, 8), (9, 0, 9), (10, 0, 10)]
    assert_rows_equal(result, [(*row, row[0] == row[2]) for row in expected])


def test_keeps_one_row_per_group_for_edge_case_documents(spark):
    rows = make_edge_case_documents()
    duplicates = [
        (50, generate_text("long", 40_000)[2000:]),
        (None, generate_text("repeated", 30)),
        (51, "WORD"),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(create_df(spark, [*rows, *duplicates, (1, "")]))
    )
    assert_rows_equal(
        deduplicated,
        add_conflicting_columns(create_df(spark, [*set(rows), (1, "")])).collect(),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []


def test_large_cluster_generates_few_candidate_pairs(spark):
    rng, config = Random(8), SimilarityConfig(2)
    original = words(rng, 100)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(1, 4)))
        for _ in range(1500)
    ]
    shingle_sets = create_df(spark, list(enumerate(texts)))
    shingle_sets = shingle_sets.select(
        F.col("doc_id").alias("node"), config.shingles(F.col("text"))
    )
    shingle_sets = materialize_as_parquet(shingle_sets.toDF("node", "shingles"))
    prefixes = prefix_shingles(shingle_sets, config)
    pairs = materialize_as_parquet(center_candidate_pairs(prefixes, config).distinct())
    components = connected_components(config.confirmed(pairs, shingle_sets))
    # An all-pairs comparison would check over a million pairs.
    assert (
        pairs.count() + cross_component_pairs(prefixes, components, config).count()
        < 30_000
    )


def test_skewed_group_is_spread_across_partitions(spark, set_option):
    set_option("spark.sql.shuffle.partitions", 16)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.enabled", False)
    df = spark.range(20_000).withColumn("k", F.expr("id DIV 20000"))
    result = with_group_aggregates(df, "k", ["id"], last=F.max("id"))
    partition_counts = result.groupBy(F.spark_partition_id(), "last").count().collect()
    assert {row.last for row in partition_counts} == {19_999} and max(
        row["count"] for row in partition_counts
    ) < 2500


def test_rejects_sketch_size_too_small_for_miss_rate():
    with pytest.raises(ValueError, match="miss rate"):
        SimilarityConfig(sketch_size=8)

"""Test spaced-seed overlap detection against a brute-force comparison of all windows."""

import re
from itertools import combinations, product
from random import Random

import pytest

from showtally.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    assert_no_python_or_cross_join,
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
    generate_text,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = [f"w{i}" for i in range(13)]
ALL_HOT_KEYS_OVERLAP = OverlapConfig(crowded_above=0)


def brute_force_overlap(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    width = min(13, len(item_words))
    hits = []
    for doc_start, item_start in product(
        range(len(doc_words) - width + 1), range(len(item_words) - width + 1)
    ):
        mismatches = sum(
            doc_words[doc_start + offset] != item_words[item_start + offset]
            for offset in range(width)
        )
        if width >= 8 and mismatches <= (2 if width == 13 else 0):
            hits.append((doc_start, mismatches))
    return hits and (
        min(hits)[0],
        max(hits)[0] + width,
        min(mismatches for _, mismatches in hits),
    )


@pytest.mark.parametrize("overlap", [OverlapConfig(), ALL_HOT_KEYS_OVERLAP])
def test_tolerates_at_most_two_substitutions(spark, overlap):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = (
        ["x" if n in positions else word for n, word in enumerate(PASSAGE)]
        for positions in substitutions
    )
    documents_df = create_df(spark, list(enumerate(map(" ".join, texts))))
    result_df = find_overlaps(
        documents_df, create_df(spark, [(7, " ".join(PASSAGE))], ITEM_SCHEMA), overlap
    )
    assert_rows_equal(
        result_df,
        [(n, 7, 0, 13, len(s)) for n, s in enumerate(substitutions) if len(s) <= 2],
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "overlap"),
    [(-1, OverlapConfig()), (10_000_000, OverlapConfig()), (-1, ALL_HOT_KEYS_OVERLAP)],
)
def test_overlaps_match_brute_force(spark, set_option, broadcast_bytes, overlap):
    set_option("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = Random(4)
    items = [words(rng, size) for size in (5, 7, 8, 12, 13, 14, 30)]
    items.append(rng.choices("ab", k=20))
    texts = [" ".join(rng.choices("ab", k=30)) for _ in range(8)]
    for item in items * 12:
        noisy_copy = ["other" if rng.random() < 0.12 else word.upper() for word in item]
        padding = [words(rng, rng.choice([0, 3, 20])) for _ in range(2)]
        texts.append(
            ", ".join(padding[0] + noisy_copy[rng.choice([0, 0, 2]) :] + padding[1])
        )
    items = list(enumerate(map(" ".join, items)))
    expected = [
        (doc_id, item_id, *hit)
        for (doc_id, text), (item_id, item) in product(enumerate(texts), items)
        if (hit := brute_force_overlap(text, item))
    ]
    assert 30 < len(expected) < 80
    documents_df = create_df(spark, list(enumerate(texts)))
    result_df = find_overlaps(
        documents_df, create_df(spark, items, ITEM_SCHEMA), overlap
    )
    assert_no_python_or_cross_join(result_df)
    assert_rows_equal(result_df, expected)


def test_flags_match_brute_force_when_items_share_a_prefix(spark):
    rng = Random(9)
    items = [
        PASSAGE[:size] + words(rng, 1 + n) for size in (7, 10, 13) for n in range(12)
    ]
    texts = [PASSAGE[:size] + words(rng, 9) for size in range(6, 14)]
    texts += [["x" if rng.random() < 0.12 else word for word in item] for item in items]
    items, texts = (list(enumerate(map(" ".join, rows))) for rows in (items, texts))
    expected = []
    for doc_id, text in texts:
        hits = [
            (item_id, *hit)
            for item_id, item in items
            if (hit := brute_force_overlap(text, item))
        ]
        aggregates = [
            agg(values) for agg, values in zip((min, min, max, min), zip(*hits))
        ]
        expected.append((doc_id, bool(hits), *(aggregates or [None] * 4)))
    assert 10 < sum(row[1] for row in expected) < len(texts) - 5
    documents_df = create_df(spark, texts)
    benchmark_df = create_df(spark, items, ITEM_SCHEMA)
    assert_rows_equal(
        flag_contaminated(documents_df, benchmark_df, OverlapConfig(crowded_above=5)),
        expected,
    )


def test_rows_with_duplicate_or_null_ids_are_flagged_independently(spark):
    passage = " ".join(PASSAGE)
    contaminated_rows = [
        (21, passage),
        (21, passage),
        (None, passage),
        (30, f"{generate_text(5, 40_000)} {passage}"),
    ]
    documents_df = add_conflicting_columns(
        create_df(spark, make_edge_case_documents() + contaminated_rows)
    )
    items = [(None, passage), (4, passage.upper()), (3, passage), (1, None), (2, "")]
    benchmark_df = add_conflicting_columns(create_df(spark, items, ITEM_SCHEMA))
    flags_df = flag_contaminated(documents_df, benchmark_df).select(
        "doc_id", "contaminated", "first_item"
    )
    clean_flags = [(doc_id, False, None) for doc_id, _ in make_edge_case_documents()]
    assert_rows_equal(
        flags_df, clean_flags + [(doc_id, True, 3) for doc_id, _ in contaminated_rows]
    )
    pairs_df = find_overlaps(documents_df, benchmark_df).select("doc_id", "item_id")
    assert_rows_equal(pairs_df, [(21, 3), (None, 3), (30, 3)])
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert_rows_equal(
        clean_df,
        add_conflicting_columns(create_df(spark, make_edge_case_documents())).collect(),
    )


def test_handles_empty_input(spark):
    rows = [(1, " ".join(PASSAGE))]
    assert (
        flag_contaminated(
            create_df(spark, []), create_df(spark, rows, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal(
        drop_contaminated(create_df(spark, rows), create_df(spark, [], ITEM_SCHEMA)),
        rows,
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("1101111",))

"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from showtally.llm.fingerprints import (
    ScaledSketch,
    sketch_to_hex,
    estimate_containment,
    merge_sketches,
    estimate_jaccard,
    sketch_documents,
)
from tests.llm.samples import (
    split_ascii_words,
    assert_no_python_or_cross_join,
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
    generate_text,
)

KIND = ScaledSketch()
EVERYTHING = ScaledSketch(scale=1)
THRESHOLD = -(2**63) + 2**61


def compute_sketches(spark, **texts):
    schema = ", ".join(f"{name} string" for name in texts)
    df = create_df(spark, [tuple(texts.values())], schema)
    return df.select(*(KIND.of(F.col(name)).alias(name) for name in texts))


def test_sketch_keeps_all_hashes_below_threshold(spark):
    text = F.col("text")
    documents_df = create_df(spark, make_edge_case_documents())
    result_df = documents_df.select(
        text, EVERYTHING.of(text), KIND.of(text), sketch_to_hex(KIND.of(text))
    )
    assert_no_python_or_cross_join(result_df)
    for text, hashes, sketch, sketch_hex in result_df.collect():
        tokens = split_ascii_words(text)
        shingle_starts = range(max(len(tokens) - 4, 1)) if tokens else ()
        assert len(hashes) == len({tuple(tokens[i : i + 5]) for i in shingle_starts})
        assert sketch == (
            [value for value in hashes if value < THRESHOLD] or hashes[:1]
        )
        assert sketch_hex == "".join(f"{value % 2**64:016X}" for value in sketch)


def test_containment_detects_paragraph_in_long_document(spark):
    paragraph = generate_text("paragraph", 1000)
    unrelated = generate_text("other", 1000)
    book = f"{generate_text('before', 30_000)} {paragraph} {generate_text('after', 30_000)}"
    sketches_df = compute_sketches(
        spark,
        part=paragraph,
        half=f"{paragraph} {unrelated}",
        other=unrelated,
        book=book,
    )
    containment_cols = [
        KIND.containment(F.col(name), F.col("book"))
        for name in ("part", "half", "other")
    ]
    actual = sketches_df.select(
        *containment_cols, estimate_jaccard(F.col("part"), F.col("book"))
    ).first()
    assert tuple(actual) == (
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        pytest.approx(1 / 61, abs=0.005),
    )


def test_merged_sketches_equal_sketch_of_union(spark):
    tokens = generate_text("whole", 400).split()
    parts = {
        "head": tokens[:204],
        "tail": tokens[200:],
        "tiny": tokens[7:12],
        "whole": tokens,
    }
    sketches_df = compute_sketches(
        spark, **{name: " ".join(part) for name, part in parts.items()}
    )
    merged = KIND.merge(F.col("head"), F.col("tiny"), F.col("tail"))
    assert sketches_df.select(merged == F.col("whole")).first()[0]


def test_short_and_empty_texts_match_only_equivalent_texts(spark):
    sketches_df = compute_sketches(
        spark, a="one two", same="ONE\ntwo", b="three", blank=" ", missing=None
    )
    pairs = [("a", "same"), ("a", "b"), ("a", "blank"), ("blank", "missing")]
    jaccard_cols = (estimate_jaccard(F.col(a), F.col(b)) for a, b in pairs)
    actual = sketches_df.select(
        *jaccard_cols, KIND.containment(F.col("blank"), F.col("a"))
    ).first()
    assert tuple(actual) == (1, 0, 0, 1, None)


def test_containment_in_merged_corpus(spark):
    corpus_df = sketch_documents(
        add_conflicting_columns(create_df(spark, make_edge_case_documents()))
    )
    assert corpus_df.count() == len(make_edge_case_documents())
    excerpt = generate_text("long", 40_000).split()[500:900]
    rows = [
        (1, " ".join(excerpt)),
        (1, " ".join(excerpt)),
        (None, generate_text("new", 400)),
        (3, None),
    ]
    result_df = estimate_containment(
        sketch_documents(create_df(spark, rows)), merge_sketches(corpus_df)
    )
    assert_no_python_or_cross_join(result_df)
    assert {row.doc_id: row.containment for row in result_df.collect()} == {
        1: 1,
        None: 0,
        3: None,
    }


def test_handles_empty_input(spark):
    empty_df = sketch_documents(create_df(spark, []))
    assert estimate_containment(empty_df, merge_sketches(empty_df)).collect() == []

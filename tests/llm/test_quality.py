"""Test the compression-based quality classifier on held-out and degenerate labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from showtally.llm import quality
from showtally.llm.corpus import in_fold, read_table
from showtally.llm.quality import (
    HELD_OUT_FOLD,
    TrainingConfig,
    drop_low_quality,
    fit_from_tables,
    fit_quality_model,
    query_quality_scores,
    score_quality,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_spam(seed):
    """Generate synthetic spam text."""
    return "!! ".join(generate_text(seed, 120).upper().split())


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 120) if n % 2 else generate_spam(n)) for n in range(80)
    ]
    labels = [(n, n % 2) for n in range(90)] + [(1, 1), (None, 0), (3, None), (5, 7)]
    return add_conflicting_columns(
        create_df(spark, rows + rows[:3] + [(81, None)])
    ), create_df(spark, labels, LABEL_SCHEMA)


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    scored = query_quality_scores(spark, medium_dir).filter("held_out")
    scored = scored.join(read_table(spark, medium_dir, "labels"), "doc_id")
    label, score, predicted = np.array(
        scored.select("quality", "score", "predicted").collect()
    ).T
    assert np.mean(label == predicted) > 0.93
    assert predicted[label == 1].mean() > 0.95 and predicted[label == 0].mean() < 0.3
    assert (
        np.mean((score - label) ** 2) < label.var() / 2
        and abs(np.mean(score - label)) < 0.05
    )


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, small_dir, tmp_path
):
    flipped = F.when(in_fold(*HELD_OUT_FOLD), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = read_table(spark, small_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert fit_from_tables(spark, str(tmp_path)) == fit_from_tables(spark, small_dir)


def test_edge_case_scores_depend_only_on_full_text(spark, labelled):
    model = fit_quality_model(*labelled)
    scores = score_quality(
        add_conflicting_columns(create_df(spark, make_edge_case_documents())), model
    ).collect()
    assert len(scores) == len(make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (0, 1)}) == 1
    clean_rows = [(None, generate_text("new", 300)), (7, generate_text("new", 30_000))]
    ends_with_spam = generate_text("new", 300) + "".join(
        generate_spam(f"new {n}") for n in range(30)
    )
    documents = add_conflicting_columns(
        create_df(spark, [*clean_rows, (7, generate_spam("new")), (8, ends_with_spam)])
    )
    assert_rows_equal(
        drop_low_quality(documents, model),
        add_conflicting_columns(create_df(spark, clean_rows)).collect(),
    )


@pytest.mark.parametrize(("rows", "size", "expected"), [(5, 10**6, 5), (100, 2000, 2)])
def test_training_sample_respects_row_and_byte_limits(labelled, rows, size, expected):
    sample = quality._sample_training_rows(
        *labelled, TrainingConfig(sample_rows=rows, sample_bytes=size)
    )
    for label in (0, 1):
        texts = [row.text for row in sample if row.quality == label and row.text]
        assert 0 < len(texts) <= expected + 1 and sum(map(len, texts)) <= size


@pytest.mark.parametrize("labels", [[], [(1, 1), (3, 1)], [(0, 0)]])
def test_accepts_all_documents_when_a_class_is_missing(spark, labelled, labels):
    model = fit_quality_model(labelled[0], create_df(spark, labels, LABEL_SCHEMA))
    assert_rows_equal(
        score_quality(create_df(spark, [(1, "text")]), model), [(1, 1.0, 1)]
    )


def test_handles_one_example_per_class_and_empty_input(spark, labelled):
    model = fit_quality_model(
        labelled[0], create_df(spark, [(0, 0), (81, 1)], LABEL_SCHEMA)
    )
    assert all(
        0 <= row.score <= 1 for row in score_quality(labelled[0], model).collect()
    )
    assert score_quality(create_df(spark, []), model).collect() == []

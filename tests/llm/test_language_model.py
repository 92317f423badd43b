"""Test the Bloom filter language model against a reference model built on plain counters."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from showtally.llm.count_filter import CountFilter, FilterShape, build_shard
from showtally.llm.language_model import (
    fit_language_model,
    query_language_model_scores,
    score_documents,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    split_ascii_words,
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)


def extract_ngrams(text, order):
    """Yield the n-grams ending at each token, shortest first. None marks a text's start and end."""
    tokens = [None, *split_ascii_words(text), None]
    for i in range(1, len(tokens)):
        yield [
            tuple(tokens[i - context_len : i + 1])
            for context_len in range(min(order, i + 1))
        ]


def compute_reference_scores(training_texts, rows, order, prior):
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    smoothed_total = 1 + sum(
        count + 1 for ngram, count in counts.items() if len(ngram) == 1
    )

    def quantised_count(ngram):
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    for doc_id, text in rows:
        unigram_counts, score = [], 0
        for unigram, *higher_order_ngrams in extract_ngrams(text, order):
            probability = (quantised_count(unigram) + 1) / smoothed_total
            for ngram in higher_order_ngrams:
                probability = (quantised_count(ngram) + prior * probability) / (
                    quantised_count(ngram[:-1]) + prior
                )
            unigram_counts.append(counts[unigram])
            score += math.log10(min(probability, 1))
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        yield doc_id, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), base_score, score


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys, absent_keys = np.sort(rng.integers(0, 2**64, (2, 50_000), np.uint64))
    counts = rng.zipf(2, len(keys))
    shard = build_shard(
        0, (keys[:100], counts[:100]), (keys[100:], counts[100:]), FilterShape()
    )
    count_filter = CountFilter([shard], 1)
    level_errors = count_filter.levels(keys, 40) - (np.log2(counts).astype(int) + 1)
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.02
    assert np.mean(count_filter.levels(absent_keys, 40) > 0) < 0.02
    assert len(shard["cells"]) < 3 * len(keys)
    assert count_filter.word_counts(keys[:101]).tolist() == [*counts[:100], 0]


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(1, 10**9), (2, 10**9), (3, 0)])
def test_oversized_filter_matches_reference_scores(spark, order, broadcast_bytes):
    training_rows = make_edge_case_documents()
    rows = [*training_rows, (99, generate_text("unseen", 300) + " novel words")]
    shape = FilterShape(bits_per_entry=2000)
    model = fit_language_model(
        add_conflicting_columns(create_df(spark, training_rows)),
        order,
        7,
        shape,
        30_000,
    )
    scores_df = score_documents(
        add_conflicting_columns(create_df(spark, rows)), model, broadcast_bytes
    )
    assert_rows_equal(
        scores_df,
        list(
            compute_reference_scores(
                [text for _, text in training_rows], rows, order, 7
            )
        ),
    )


def test_broadcast_and_sharded_scores_match_and_depend_on_word_order(spark):
    sentences = [generate_text(n, 12) for n in range(30)]
    model = fit_language_model(
        create_df(spark, list(enumerate(sentences * 20))), shard_text_bytes=50
    )
    text = " ".join(sentences[:5])
    documents_df = create_df(
        spark,
        [(0, text), (1, " ".join(text.split()[::-1])), (2, generate_text("x", 99))],
    )
    broadcast_scores_df = score_documents(documents_df, model)
    assert get_physical_plan(broadcast_scores_df).count(
        "Exchange"
    ) == get_physical_plan(documents_df).count("Exchange")
    forward, backward, _ = rows = sorted(broadcast_scores_df.collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > forward.base_score + 30 > backward.score + 15
    assert_rows_equal(score_documents(documents_df, model, broadcast_bytes=0), rows)


def test_sharded_scoring_spans_arrow_batches_without_shuffling_text(spark, set_option):
    documents_df = create_df(spark, [(n, generate_text(n % 20, 60)) for n in range(40)])
    expected = score_documents(
        documents_df, fit_language_model(documents_df, 3, shard_text_bytes=3000)
    )
    expected = expected.collect()
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    model = fit_language_model(documents_df, 3, shard_text_bytes=3000)
    scores_df = score_documents(documents_df, model, broadcast_bytes=0)
    assert "text#" not in get_physical_plan(scores_df)
    assert_rows_equal(scores_df, expected)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**9])
def test_handles_empty_input(spark, broadcast_bytes):
    model = fit_language_model(create_df(spark, []))
    assert score_documents(create_df(spark, []), model, broadcast_bytes).collect() == []
    scores_df = score_documents(
        create_df(spark, [(1, "a b"), (2, None)]), model, broadcast_bytes
    )
    assert_rows_equal(scores_df, [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)])


def test_sample_document_scores_approximate_reference(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    total_tokens = sum(len(split_ascii_words(text)) + 1 for text in training_texts)
    actual_by_id = {
        row.doc_id: row
        for row in query_language_model_scores(spark, small_dir).collect()
    }
    errors = []
    for doc_id, num_tokens, num_known, base_score, score in compute_reference_scores(
        training_texts, rows, 2, 500
    ):
        *exact_fields, estimated_score = actual_by_id.pop(doc_id)
        assert exact_fields == [
            doc_id,
            doc_id in held_out_ids,
            num_tokens,
            num_known,
            total_tokens,
            pytest.approx(base_score),
        ]
        errors.append(abs(estimated_score - score) / num_tokens)
    # A false positive roughly doubles one count, and a text may consist mostly of that one word.
    assert not actual_by_id and np.mean(errors) < 0.01 and max(errors) < math.log10(2.5)

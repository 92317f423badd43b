"""Test token attribution against the full-text offsets from the tokenizers library."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from showtally.llm import tokenizing
from showtally.llm.token_counts import (
    count_field_tokens,
    count_section_tokens,
    count_span_tokens,
)
from showtally.llm.tokenizing import TextEncoder, read_tokenizer
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)

SPAN_SCHEMA = (
    "doc_id long, text string, parts array<struct<name string, start int, end int>>"
)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000a1.é…日🙂",
    "'s",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer(None))


def counted(offsets, start, end, rule):
    anchors = {
        "first": [token_start for token_start, _ in offsets],
        "middle": [
            (token_start + token_end - 1) // 2 for token_start, token_end in offsets
        ],
        "last": [token_end - 1 for _, token_end in offsets],
    }
    n_crossing = sum(0 < min(b, end) - max(a, start) < b - a for a, b in offsets)
    return (
        sum(start <= anchor < end for anchor in anchors[rule]),
        n_crossing,
        len(offsets),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_encoding_matches_full_text_ids_and_offsets(tokenizer, encoder, texts):
    ids, bounds = encoder.ids(pa.array(texts))
    starts, ends, _ = encoder.spans(pa.array(texts))
    char_offset = 0
    for text, lo, hi in zip(texts, bounds, bounds[1:]):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert ids[lo:hi].tolist() == expected.ids
        assert (
            list(zip(starts[lo:hi] - char_offset, ends[lo:hi] - char_offset))
            == expected.offsets
        )
        char_offset += len(text)


def test_encoding_is_correct_after_cache_eviction(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    for seed in range(6):
        text = generate_text(seed, 40)
        assert encoder.ids(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    ("rule", "by_words"),
    [("first", False), ("middle", False), ("last", False), ("middle", True)],
)
def test_random_span_counts_match_brute_force(
    spark, tokenizer, word_tokenizer_path, rule, by_words
):
    path = word_tokenizer_path if by_words else None
    tokenizer = Tokenizer.from_file(path) if path else tokenizer
    rng, rows, expected = Random(1), [], []
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60)]):
        length = len(text or "")
        spans = [
            (str(n), *rng.choices([None, *range(-2, length + 3)], k=2))
            for n in range(12)
        ]
        rows.append((doc_id, text, spans))
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        for index, (name, start, end) in enumerate(spans):
            start = min(max(start or 0, 0), length)
            end = length if end is None else min(max(end, start), length)
            expected.append(
                (doc_id, index, name, start, end, *counted(offsets, start, end, rule))
            )
    documents = add_conflicting_columns(create_df(spark, rows, SPAN_SCHEMA))
    assert_rows_equal(
        count_span_tokens(documents, F.col("parts"), rule, path), expected
    )


@pytest.mark.parametrize(("rule", "counts"), [("first", [2, 0]), ("last", [1, 1])])
def test_token_crossing_field_boundary_is_attributed_by_rule(spark, rule, counts):
    df = create_df(
        spark, [(1, "Hello", "world")], "doc_id long, title string, body string"
    )
    result = count_field_tokens(df, ["title", "body"], " ", rule)
    expected = [("title", 0, 6, counts[0], 1), ("body", 6, 11, counts[1], 1)]
    assert_rows_equal(
        result.select("name", "start", "end", "n_tokens", "n_crossing"), expected
    )


def test_rows_without_spans_fall_back_to_full_text(spark):
    df = create_df(
        spark, [(1, "a b", None), (2, "a b", []), (None, None, [None])], SPAN_SCHEMA
    )
    result = count_span_tokens(df, F.col("parts")).select(
        "doc_id", "name", "end", "n_tokens"
    )
    assert_rows_equal(result, [(1, None, 3, 2), (2, None, 3, 2), (None, None, 0, 0)])


def test_section_counts_sum_to_document_totals_without_shuffle(spark, tokenizer):
    rows = make_edge_case_documents()
    result = count_section_tokens(add_conflicting_columns(create_df(spark, rows)))
    assert get_physical_plan(result).count("Exchange") == get_physical_plan(
        create_df(spark, rows)
    ).count("Exchange")
    doc_totals = [
        (doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows
    ]
    assert_rows_equal(
        result.filter("section = 0").select("doc_id", "doc_tokens"), doc_totals
    )
    total_tokens, total_chars = result.agg(
        F.sum("n_tokens"), F.sum(F.expr("end - start"))
    ).first()
    assert total_tokens == sum(count for _, count in doc_totals)
    assert total_chars == sum(len(text or "") for _, text in rows)


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert count_section_tokens(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(create_df(spark, []), rule="longest")

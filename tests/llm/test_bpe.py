"""Test the BPE automaton against a naive merge implementation and the tokenizers library."""

import hashlib
import struct
from itertools import product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showtally.llm.bpe import (
    BpeCodec,
    decode_documents,
    encode_documents,
    query_bpe_digests,
    round_trip,
)
from showtally.llm.bpe_automaton import START_STATE, BpeAutomaton
from showtally.llm.tokenizing import read_tokenizer
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def apply_merges(word, merges):
    tokens = list(word)
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(read_tokenizer(None))


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_naive_bpe(seed):
    rng = Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 9:
        pair = tuple(rng.choices(vocabulary, k=2))
        if "".join(pair) not in vocabulary and len("".join(pair)) < 6:
            merges.append(pair)
            vocabulary.append("".join(pair))
    automaton = BpeAutomaton(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges
    )
    for letters in product("ab", repeat=9):
        word = "".join(letters)
        assert [
            vocabulary[token_id] for token_id in automaton.encode(word)
        ] == apply_merges(word, merges)
    for token_ids in product(range(len(vocabulary)), repeat=3):
        state = START_STATE
        for token_id in token_ids:
            state = None if state is None else automaton.step(state, token_id)
        tokens = [vocabulary[token_id] for token_id in token_ids]
        assert (state is not None) == (apply_merges("".join(tokens), merges) == tokens)


def test_rejects_out_of_order_merges_and_unknown_characters():
    vocabulary = {"a": 0, "aa": 1, "aaa": 2}
    with pytest.raises(ValueError, match="earlier"):
        BpeAutomaton(vocabulary, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="vocabulary"):
        BpeAutomaton(vocabulary, [("a", "a")]).encode("ab")


@settings(deadline=None, max_examples=300, database=None)
@given(st.text() | st.text("aeinst \n'.0"))
def test_encode_matches_library_for_arbitrary_text(tokenizer, codec, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [pack_token_ids(tokenizer.encode(text).ids)]
    assert codec.decode(ids).to_pylist() == [text]


def test_encode_matches_library_for_every_token_with_random_suffix(tokenizer, codec):
    rng = Random(2)
    vocab_size = tokenizer.get_vocab_size()
    texts = tokenizer.decode_batch(
        [[token_id, rng.randrange(vocab_size)] for token_id in range(vocab_size)]
    )
    expected = [
        pack_token_ids(encoding.ids) for encoding in tokenizer.encode_batch_fast(texts)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_documents_round_trip(spark, tokenizer):
    expected = []
    for doc_id, text in make_edge_case_documents():
        ids = tokenizer.encode(text or "").ids
        expected.append((doc_id, len(ids), pack_token_ids(ids), text or "", True))
    documents_df = add_conflicting_columns(create_df(spark, make_edge_case_documents()))
    assert_rows_equal(round_trip(documents_df), expected)
    assert_rows_equal(
        decode_documents(encode_documents(documents_df)), [row[::3] for row in expected]
    )


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer):
    rng = Random(3)
    # Random ids that split multi-byte characters and include out-of-vocabulary values.
    id_lists = [
        rng.choices([*range(300), 50256, 60000, 2**32 - 1], k=n) for n in range(40)
    ]
    rows = [(None, None), *((n, pack_token_ids(ids)) for n, ids in enumerate(id_lists))]
    expected = enumerate(tokenizer.decode_batch(id_lists, skip_special_tokens=False))
    result_df = decode_documents(
        create_df(spark, rows, "doc_id long, token_ids binary")
    )
    assert_rows_equal(result_df, [(None, ""), *expected])


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(
    spark, word_tokenizer_path
):
    assert round_trip(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(create_df(spark, []), word_tokenizer_path)


def test_sample_document_digests_match_library(spark, small_dir, tokenizer):
    expected = []
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"] or "").ids
        payloads = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests, True))
    assert_rows_equal(query_bpe_digests(spark, small_dir), expected)

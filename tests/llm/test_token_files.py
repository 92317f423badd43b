"""Test Huffman codes against exhaustive search, and token files for lossless round trips."""

import struct
import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from showtally.llm.huffman import HuffmanCode, compute_code_lengths
from showtally.llm.token_files import (
    query_token_file_digests,
    read_token_files,
    write_token_files,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
    generate_text,
)

END_OF_TEXT_ID = 50256


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.integers(0, 12).map(lambda power: 3**power), min_size=2, max_size=7))
def test_length_limited_codes_are_optimal(counts):
    candidates = product([1, 2, 3], repeat=len(counts))
    min_cost = min(
        np.dot(bits, counts) for bits in candidates if sum(8 >> b for b in bits) <= 8
    )
    lengths = compute_code_lengths(np.array(counts), 3)
    assert np.dot(lengths, counts) == min_cost and sum(8 >> lengths) == 8


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8), interval=2)
    payload, checkpoints = code.encode(np.array([2, 4, 0, 3]))
    assert payload == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([1]))
    with pytest.raises(ValueError, match="bits"):
        compute_code_lengths(np.ones(9), 3)


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.integers(0, 39)), st.integers(1, 9), st.sampled_from([6, 11, 20]))
def test_decoding_can_start_at_any_checkpoint(ids, interval, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits), interval)
    payload, checkpoints = code.encode(np.array(ids, int))
    for start in range(len(checkpoints) + 1):
        remaining = ids[start * interval :]
        assert (
            code.decode(payload, checkpoints[start:], len(remaining)).tolist()
            == remaining
        )


def test_edge_case_documents_round_trip_in_order_across_files(
    spark, tmp_path, tokenizer, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = make_edge_case_documents() + [
        (100 + n, generate_text(n, 50)) for n in range(60)
    ]
    size_options = {
        "checkpoint_interval": 7,
        "block_text_bytes": 500,
        "file_bytes": 3000,
    }
    write_token_files(
        add_conflicting_columns(create_df(spark, rows)),
        str(tmp_path),
        END_OF_TEXT_ID,
        max_code_bits=12,
        **size_options,
    )
    assert len(list(tmp_path.glob("*.tok"))) > 3
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in stored
    ]
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, END_OF_TEXT_ID])
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_writes_corpus_without_text_and_rejects_overwrite(spark, tmp_path, rows):
    output_dir = str(tmp_path / "a folder é")
    write_token_files(create_df(spark, rows), output_dir, 0)
    assert_rows_equal(
        read_token_files(spark, output_dir), [(1, 0, 1, bytes(4))] * len(rows)
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, rows), output_dir, 0)


def test_ignores_orphaned_files_and_detects_corruption(spark, tmp_path):
    write_token_files(
        create_df(spark, [(1, generate_text(1, 50))]), str(tmp_path), END_OF_TEXT_ID
    )
    (file,) = tmp_path.glob("*.tok")
    content = file.read_bytes()
    # Simulate a partial file left by a lost executor, then a bit flip in the committed file.
    (tmp_path / "part-000000-0000-lost.tok").write_bytes(content[:-9])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    file.write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_document_digests_match_reference(spark, small_dir, tokenizer):
    start, expected = 0, []
    for row in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*tokenizer.encode(row["text"] or "").ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert_rows_equal(query_token_file_digests(spark, small_dir), expected)

"""Read and write a tokenized corpus as Huffman-coded binary files, ordered by ``doc_id``.

The first pass counts token frequencies across all documents to build a single Huffman code. The
second range-partitions and sorts the texts by ``doc_id``, and each task writes its partition to its
own files. Texts are tokenized twice because the token ids would be larger to store and shuffle than
the texts themselves.

A Parquet index lists every block with its offset in the token stream. It is written last, so its
presence marks the output as complete.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally import files
from showtally.llm.corpus import read_table, select_texts
from showtally.llm.huffman import HuffmanCode, compute_code_lengths
from showtally.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    SharedFolder,
    iter_rows,
    map_batches,
    iter_text_chunks,
)
from showtally.llm.token_format import (
    pack_file_header,
    pack_block,
    read_huffman_code,
    unpack_block,
)
from showtally.llm.tokenizing import pack_ids, read_tokenizer, get_worker_encoder
from showtally.operators.running import with_running_aggregates
from showtally.workspace import materialize_as_parquet, make_unique_path

_INDEX_DIR = "index"
_BLOCKS_PER_READER = 32


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_code_bits: int = 18,
    checkpoint_interval: int = 256,
    block_text_bytes: int = CHUNK_BYTES,
    file_bytes: int = 256 << 20,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a folder with no existing corpus.

    Null or empty text is written as just ``end_id``. Null document ids sort first, ties are broken
    by text hash, and duplicate rows are preserved. Documents are never split, so a very long one
    produces a large block. Empty input produces an empty index and no token files.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/{_INDEX_DIR}"):
        raise FileExistsError(f"{folder} already holds token files")
    broadcast_tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    target = SharedFolder.make(spark, folder)

    def tokenize(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        token_ids, doc_offsets = get_worker_encoder(broadcast_tokenizer.value).ids(
            chunk["text"]
        )
        return np.insert(token_ids, doc_offsets[1:], end_id), doc_offsets + np.arange(
            len(doc_offsets)
        )

    def count_tokens(batches: Batches) -> Iterator[dict]:
        for chunk in iter_text_chunks(batches):
            counts = np.bincount(tokenize(chunk)[0])
            yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    texts = select_texts(documents)
    code = _fit_huffman_code(
        map_batches(texts, count_tokens, "id int, n long"),
        max_code_bits,
        checkpoint_interval,
    )

    def write_partition(batches: Batches) -> Iterator[dict]:
        chunks = iter_text_chunks(batches, block_text_bytes)
        for file_index, first_chunk in enumerate(chunks):
            name = target.attempt_name(file_index, ".tok")
            with target.create(name) as file:
                file.write(pack_file_header(code))
                for chunk in chain([first_chunk], chunks):
                    token_ids, doc_offsets = tokenize(chunk)
                    offset = file.tell()
                    size = file.write(
                        pack_block(code, chunk["doc_id"], token_ids, doc_offsets)
                    )
                    yield {
                        "file": [name],
                        "offset": [offset],
                        "size": [size],
                        "n": [len(token_ids)],
                    }
                    if offset + size >= file_bytes:
                        break

    # The text hash spreads rows with a duplicate or null doc_id across partitions to avoid skew.
    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = map_batches(
        sorted_texts, write_partition, "file string, offset long, size long, n long"
    )
    _build_block_index(blocks.withColumnRenamed("n", "n_tokens")).write.parquet(
        f"{folder}/{_INDEX_DIR}"
    )


def _fit_huffman_code(
    partial_counts: DataFrame, max_bits: int, interval: int
) -> HuffmanCode:
    """Build the corpus-wide Huffman code. The driver collects at most one row per token id."""
    totals = dict(partial_counts.groupBy("id").sum("n").collect())
    counts = np.zeros(max(totals, default=0) + 1, np.int64)
    counts[list(totals)] = list(totals.values())
    return HuffmanCode(compute_code_lengths(counts, max_bits), interval)


def _build_block_index(blocks: DataFrame) -> DataFrame:
    """Assign block ids in write order and add each block's token stream offset as ``start``."""
    id_cols = {"task": F.spark_partition_id(), "block": F.monotonically_increasing_id()}
    index = materialize_as_parquet(blocks.withColumns(id_cols)).withColumn(
        "end", F.col("n_tokens")
    )
    index = with_running_aggregates(
        index, [], "block", {"end": F.sum}, block=F.col("task")
    )
    return index.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "task", "end"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids``.

    Blocks are decoded independently, so many tasks can read a large file in parallel. A corrupt
    block raises an error.
    """
    source = SharedFolder(spark, folder)
    index = spark.read.parquet(files.literal_path(f"{folder}/{_INDEX_DIR}"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _BLOCKS_PER_READER
    )

    def read_partition(batches: Batches) -> Iterator[dict]:
        for name, blocks in groupby(iter_rows(batches), itemgetter("file")):
            with source.open(name) as file:
                code = read_huffman_code(file)
                for block in blocks:
                    content = file.read_at(block["size"], block["offset"])
                    doc_ids, token_ids, doc_offsets = unpack_block(code, content)
                    yield {
                        "doc_id": doc_ids,
                        "start": block["start"] + doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                        "token_ids": pack_ids(token_ids, doc_offsets),
                    }

    blocks = index.repartitionByRange(num_partitions, "block").sortWithinPartitions(
        "block"
    )
    return map_batches(
        blocks,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def query_token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return their offsets and checksums."""
    folder = make_unique_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, end_id=2)
    decoded = read_token_files(spark, folder)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )

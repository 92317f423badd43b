"""Store documents in blocks that any task can read, so only block locations are shuffled."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from showtally.llm.tasks import Batches, SharedFolder, map_batches, iter_text_chunks
from showtally.workspace import materialize_as_parquet

_BLOCK_LOCATION_SCHEMA = "block long, file string, offset long, size long"


def write_blocks(df: DataFrame, folder: SharedFolder) -> DataFrame:
    """Write rows with a ``text`` column as blocks, and return each block's id and location."""

    def write_partition(batches: Batches) -> Iterator[dict]:
        name = folder.attempt_name(0, ".blocks")
        first_block_id = TaskContext.get().partitionId() << 32
        with folder.create(name) as file:
            for block_id, chunk in enumerate(iter_text_chunks(batches), first_block_id):
                offset = file.tell()
                size = file.write(_serialize_chunk(chunk))
                yield {
                    "block": [block_id],
                    "file": [name],
                    "offset": [offset],
                    "size": [size],
                }

    return materialize_as_parquet(
        map_batches(df, write_partition, _BLOCK_LOCATION_SCHEMA)
    )


def _serialize_chunk(chunk: pa.RecordBatch) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
        writer.write_batch(chunk)
    return sink.getvalue()


def read_block(folder: SharedFolder, location: dict) -> pa.RecordBatch:
    """Read the record batch stored at a block location."""
    with folder.open(location["file"]) as file:
        content = file.read_at(location["size"], location["offset"])
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content, options=options).read_next_batch()

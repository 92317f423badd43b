"""Helpers for Python code in Spark tasks: size-bounded Arrow batches and shared file storage."""

import gc
import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showtally import files
from showtally.workspace import make_unique_path

Batches = Iterable[pa.RecordBatch]

# Kept small because intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts = weakref.WeakSet()
_worker_cache = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors without installing it there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = SharedFolder.make(spark, make_unique_path(spark, "library"))
    name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    with folder.create(name) as file:
        file.write(buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{name}")
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as a dict of columns."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def get_worker_state[State](factory: Callable[..., State], *args: Hashable) -> State:
    """Return ``factory(*args)``, cached across the tasks of a Python worker.

    Workers are reused across jobs and operators, so only the most recent entry is cached.
    """
    key = (factory, args)
    if key not in _worker_cache:
        _worker_cache.clear()
        gc.collect()
        _release_memory()
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def _release_memory() -> None:
    """Release unused Arrow and NumPy allocator memory so idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices in order, each with under ``chunk_bytes`` of text plus one document."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch[start:end]


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def iter_groups(
    batches: Batches, key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Return ``(key, batch slices)`` pairs for rows sorted by the non-null integer ``key_col``."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_starts = np.unique(batch[key_col].to_numpy(), return_index=True)[1]
            for start, end in pairwise([*group_starts, len(batch)]):
                yield batch[start:end]

    return groupby(split_by_key(), lambda batch_slice: batch_slice[key_col][0].as_py())


def iter_column_batches(rows: Iterable[dict], batch_size: int) -> Iterator[dict]:
    """Yield batches of up to ``batch_size`` rows, each as a dict of columns."""
    for batch in batched(rows, batch_size):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parts(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and zero-based offsets of a list array."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten(), offsets - offsets[0]


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``data``, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class SharedFolder:
    """A folder on shared storage that tasks read from and write to.

    Each task attempt writes uniquely named files and returns their names as rows. Spark keeps the
    output of only one attempt, so a persisted manifest never lists a partial or duplicate file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.uri = files.qualified_uri(spark, path)

    @classmethod
    def make(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Return the folder at ``path``, creating it if it does not exist."""
        files.make_folder(spark, path)
        return cls(spark, path)

    @staticmethod
    def attempt_name(file_index: int, suffix: str) -> str:
        """Return a unique file name for this task attempt. Names sort by partition, then index."""
        return f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid.uuid4().hex}{suffix}"

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{path}/{name}")

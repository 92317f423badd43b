"""Utilities to list, rename and concatenate files on the file system that a path resolves to."""

import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


class FileEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    path: str
    is_file: bool
    size: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark would and return its fully qualified, percent-encoded URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List ``folder`` non-recursively, sorted by name. A missing folder gives an empty list."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        path = f"{folder.rstrip('/')}/{name}"
        entries.append(FileEntry(name, path, status.isFile(), status.getLen()))
    return sorted(entries)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file, raising ``FileExistsError`` if the destination exists."""
    fs, src_path = _resolve_path(spark, source)
    _, dst_path = _resolve_path(spark, destination)
    if fs.exists(dst_path):
        raise FileExistsError(destination)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {destination}")


def concatenate_files(
    spark: SparkSession, groups: Sequence[Sequence[str]], folder: str
) -> list[str]:
    """Concatenate each group of files and return one path per group.

    A single-file group keeps its original path. Each larger group is written to a new file in
    ``folder`` by a Spark task.
    """
    paths = [group[0] for group in groups]
    pending = [
        (i, [qualified_uri(spark, path) for path in g])
        for i, g in enumerate(groups)
        if len(g) > 1
    ]
    if not pending:
        return paths
    folder_uri = qualified_uri(spark, folder)

    def concatenate_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for group_index, uris in (
                pending[task_id] for task_id in batch["id"].to_pylist()
            ):
                # A unique name avoids collisions with lost or speculative task attempts.
                name = uuid.uuid4().hex
                with fs.open_output_stream(f"{base_path}/{name}") as output_file:
                    for uri in uris:
                        with fs.open_input_file(
                            FileSystem.from_uri(uri)[1]
                        ) as input_file:
                            shutil.copyfileobj(input_file, output_file, 1 << 20)
                yield pa.RecordBatch.from_pydict(
                    {"number": [group_index], "name": [name]}
                )

    tasks_df = spark.range(len(pending), numPartitions=len(pending))
    for group_index, name in tasks_df.mapInArrow(
        concatenate_groups, "number long, name string"
    ).collect():
        paths[group_index] = f"{folder}/{name}"
    return paths


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, which streaming sources use to order pending files."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with the ``maxFileAge`` limit effectively disabled.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "36500d")

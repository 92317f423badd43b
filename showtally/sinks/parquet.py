"""Parquet sinks with three write strategies: partition overwrite, append-only and versioned.

Each assumes a single writer. Spark writes to a hidden staging directory and commits at the end, so
a job that fails before committing leaves the table unchanged.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from showtally import files
from showtally.operators.frames import conform_to_schema, empty_frame
from showtally.sources.schemas import SchemaMismatchError, require_columns


@dataclass(frozen=True)
class PartitionedTable:
    """A table updated by dynamic partition overwrite."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ("day",)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        writer = conform_to_schema(df, self.schema).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))

    def partitions(self) -> list[str]:
        """List the existing values of the first partition column."""
        prefix = f"{self.partition_by[0]}="
        names = (entry.name for entry in files.list_folder(self.spark, self.path))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, only: Iterable[date | int | str] | None = None) -> DataFrame:
        """Read the table. With ``only``, all other partitions are pruned before file listing."""
        requested_paths = [self.path]
        if only is not None:
            requested_paths = [
                f"{self.path}/{self.partition_by[0]}={value}"
                for value in sorted(set(only))
            ]
        existing_paths = [
            path for path in requested_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return conform_to_schema(
            reader.parquet(*map(files.literal_path, existing_paths)), self.schema
        )


class DayPartitionedTable(PartitionedTable):
    """A table with one row per day, so overwriting a day's partition is an upsert."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the row for each day in ``df``."""
        self.replace_partitions(df)

    def as_stored(self) -> Self:
        """Return the table with its on-disk schema, which must include the declared columns."""
        if not self.partitions():
            if any(
                entry.name[0] not in "_."
                for entry in files.list_folder(self.spark, self.path)
            ):
                raise SchemaMismatchError(
                    f"{self.path} is not partitioned by {self.partition_by[0]}"
                )
            return self
        actual_types = dict(
            self.spark.read.parquet(files.literal_path(self.path)).dtypes
        )
        require_columns(self.path, self.schema, actual_types)
        return replace(self, schema=", ".join(map(" ".join, actual_types.items())))


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of immutable report rows, one per day or run."""

    spark: SparkSession
    path: str
    schema: str
    key: str = "id"

    def append(self, df: DataFrame) -> None:
        """Append the rows as a single file, so the write is atomic."""
        writer = (
            conform_to_schema(df, self.schema)
            .repartition(1)
            .write.option("maxRecordsPerFile", 0)
        )
        writer.parquet(self.path, mode="append")

    def insert_new(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        self.append(df.join(self.read(), self.key, "left_anti"))

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            files.literal_path(self.path)
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully replaced by writing a new numbered version directory.

    A version becomes visible once Spark writes its ``_SUCCESS`` marker, so readers never see a
    partial write. Older versions are retained until the table's owner deletes them.
    """

    spark: SparkSession
    path: str

    def publish(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Publish ``df`` as the next version of the table, tagged with ``label``."""
        next_version = 1 + max(
            (version for version, _, _ in self._versions()), default=0
        )
        dir_name = (
            f"v{next_version:06d}-{quote(label, safe='')}"
            if label
            else f"v{next_version:06d}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{dir_name}")

    def labels(self) -> list[str]:
        """Return the labels of all published versions, oldest first."""
        return [label for label, _ in self.newest_first()][::-1]

    def newest_first(self) -> Iterator[tuple[str, str]]:
        """Yield the label and path of each published version, newest first."""
        for _, label, version_path in reversed(self._versions()):
            if files.exists(self.spark, f"{version_path}/_SUCCESS"):
                yield label, version_path

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the latest published version."""
        for _, version_path in self.newest_first():
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(files.literal_path(version_path))
        raise FileNotFoundError(f"nothing has been published at {self.path}")

    def _versions(self) -> list[tuple[int, str, str]]:
        return sorted(
            (int(match[1]), unquote(match[2] or ""), entry.path)
            for entry in files.list_folder(self.spark, self.path)
            if (match := re.fullmatch(r"v(\d+)(?:-(.+))?", entry.name))
        )

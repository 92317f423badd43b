"""Read the web server's log folder: a live file and one gzip archive per rotation."""

import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally import files
from showtally.functions.times import DAY
from showtally.operators.frames import empty_frame, union_by_name
from showtally.operators.series import collect_distinct_days
from showtally.settings import Settings
from showtally.sources.schemas import ACCESS_LOG
from showtally.workspace import make_unique_path

logger = logging.getLogger(__name__)

GZIP_SUFFIX = ".gz"
# By default, Spark also treats a lone carriage return as a line separator.
_LINE_SEPARATOR = "\n"
# Target compressed bytes per parsing task. Logs decompress to about ten times this size.
_GZIP_BYTES_PER_TASK = 16 * 1024 * 1024
_GZIP_RATIO = 10
# Target uncompressed bytes per task when grouping or sorting whole lines.
_HELD_BYTES_PER_TASK = 32 * 1024 * 1024
# Maximum number of lines in one chunk of a file sent to a write task.
_LINES_PER_RUN = 300_000


def archive_name(base_name: str, day: date) -> str:
    """Return the name of the archive created by the rotation early on ``day``."""
    return f"{base_name}-{day:%Y%m%d}{GZIP_SUFFIX}"


def files_for_day(
    base_name: str, day: date, existing_files: Collection[str]
) -> list[str]:
    """Return the names of the files that a daily run reads.

    A day's first hours are in its own archive and the rest are in the next day's. The live file
    replaces the first of the two that does not exist yet, and ends the list.
    """
    selected = []
    for archive in (archive_name(base_name, day), archive_name(base_name, day + DAY)):
        if archive not in existing_files:
            return [*selected, base_name]
        selected.append(archive)
    return selected


def files_for_day_column(
    base_name: str, day: Column, existing_files: Collection[str]
) -> Column:
    """Return the equivalent of ``files_for_day`` as an array column, given a date column."""

    def archive_name_column(rotation_day: Column) -> Column:
        date_suffix = F.replace(rotation_day.cast("string"), F.lit("-"))
        return F.concat(F.lit(f"{base_name}-"), date_suffix, F.lit(GZIP_SUFFIX))

    day_archive = archive_name_column(day)
    next_archive = archive_name_column(F.date_add(day, 1))
    live_file = F.lit(base_name)
    return (
        F.when(~day_archive.isin(list(existing_files)), F.array(live_file))
        .when(~next_archive.isin(list(existing_files)), F.array(day_archive, live_file))
        .otherwise(F.array(day_archive, next_archive))
    )


def parse_archive_day(base_name: str, file_name: Column) -> Column:
    """Parse the rotation date from an archive's name. Return null for any other file."""
    pattern = rf"\A\Q{base_name}\E-(\d{{8}})\Q{GZIP_SUFFIX}\E\z"
    date_suffix = F.regexp_extract(file_name, pattern, 1)
    return F.regexp_replace(date_suffix, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")


def collect_archive_names(lines: DataFrame, base_name: str) -> list[str]:
    """Collect the names of the source archives of ``lines``, at most one per calendar day."""
    file_names = lines.select("file_name").distinct()
    rotation_days = collect_distinct_days(
        file_names.withColumn("day", parse_archive_day(base_name, F.col("file_name")))
    )
    return [archive_name(base_name, day) for day in rotation_days]


def repartition_lines(lines: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition lines into at most ``num_partitions``, by ``keys`` or else randomly.

    The map task may be decompressing an archive of any size, so it must not buffer its rows. Spark
    would sort them in memory for a round-robin shuffle, or above the bypass merge threshold.
    """
    conf = lines.sparkSession.sparkContext.getConf()
    max_partitions = (
        int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
        or num_partitions
    )
    return lines.repartition(
        min(num_partitions, max_partitions), *(keys or [F.rand(seed=0)])
    )


def _select_lines_with_file_name(text: DataFrame) -> DataFrame:
    # Spark reports the name URI-encoded, where a plus sign is literal and must not become a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return text.select(file_name.alias("file_name"), F.col("value").alias("line"))


@dataclass(frozen=True)
class LogFolder:
    """Reads plain and gzip files as rows of ``file_name`` and ``line``."""

    spark: SparkSession
    path: str

    @cached_property
    def base_name(self) -> str:
        """The name of the live file, which is also the prefix of every access log's name."""
        return Settings.from_session(self.spark).log_base_name

    def entries(self) -> list[files.FileEntry]:
        """List the top-level files whose name starts with the base name."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"no log folder at {self.path}")
        all_entries = files.list_folder(self.spark, self.path)
        return [
            e for e in all_entries if e.is_file and e.name.startswith(self.base_name)
        ]

    def tasks_to_hold(self) -> int:
        """Estimate the partition count needed to group or sort all lines, at least one per core."""
        entries = self.entries()
        sizes = (
            e.size * _GZIP_RATIO if e.name.endswith(GZIP_SUFFIX) else e.size
            for e in entries
        )
        return max(
            sum(sizes) // _HELD_BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )

    def read_all(self) -> DataFrame:
        """Read the lines of every access log, including duplicates."""
        return self._read(self.entries())

    def read_live_and_archives(self) -> tuple[DataFrame, DataFrame]:
        """Read the live file and all other access logs as two separate DataFrames."""
        entries = self.entries()
        live_entries = [entry for entry in entries if entry.name == self.base_name]
        return self._read(live_entries), self._read(
            [entry for entry in entries if entry not in live_entries]
        )

    def read_day(self, day: date) -> DataFrame:
        """Read the files for a daily run. A missing live file is skipped with a warning."""
        entries_by_name = {entry.name: entry for entry in self.entries()}
        file_names = files_for_day(self.base_name, day, entries_by_name)
        if file_names[-1] not in entries_by_name:
            logger.warning(
                "%s has no %s, so %s may be undercounted",
                self.path,
                file_names[-1],
                day,
            )
        return self._read(
            [entries_by_name[name] for name in file_names if name in entries_by_name]
        )

    def stream(self, continuous: bool = False, with_live: bool = False) -> DataFrame:
        """Stream the lines of new archives. Each micro-batch reads all pending files.

        A file is read only once, and the live file's lines reappear in its archive, so the live
        file is excluded by default. Set ``with_live`` only if the folder is no longer rotated.
        """
        glob_pattern = files.literal_path(self.base_name) + ("*" if with_live else "?*")
        # Without a recursive lookup, Spark rereads a whole batch for every path in it that looks
        # like a glob pattern. Files that the lookup finds in subfolders are filtered out below.
        text = files.file_stream_reader(self.spark).text(
            files.literal_path(self.path),
            lineSep=_LINE_SEPARATOR,
            pathGlobFilter=glob_pattern,
            recursiveFileLookup=True,
        )
        depth = len(re.findall("[^/]+", files.qualified_uri(self.spark, self.path)))
        is_top_level = (
            F.regexp_count("_metadata.file_path", F.lit("[^/]+")) == depth + 1
        )
        lines = _select_lines_with_file_name(text.filter(is_top_level))
        # A continuous stream usually gets one archive per batch, which a single task decompresses.
        if continuous or self._outsized(self.entries()):
            return repartition_lines(lines, self.spark.sparkContext.defaultParallelism)
        return lines

    def _outsized(self, entries: Sequence[files.FileEntry]) -> list[files.FileEntry]:
        """Return the archives large enough to cause skew if parsed by a single task."""
        bytes_per_core = (
            sum(entry.size for entry in entries)
            / self.spark.sparkContext.defaultParallelism
        )
        threshold = 2 * max(bytes_per_core, _GZIP_BYTES_PER_TASK)
        return [
            e for e in entries if e.name.endswith(GZIP_SUFFIX) and e.size > threshold
        ]

    def _read(self, entries: Sequence[files.FileEntry]) -> DataFrame:
        if not entries:
            return empty_frame(self.spark, ACCESS_LOG.schema)
        # Gzip is not splittable, so repartition large archives to parse them in parallel. Do this
        # per file so that each task still covers only a few days.
        large_files = self._outsized(entries)
        dfs = [
            repartition_lines(self._scan([e]), e.size // _GZIP_BYTES_PER_TASK)
            for e in large_files
        ]
        if other_files := [entry for entry in entries if entry not in large_files]:
            dfs.append(self._scan(other_files))
        return union_by_name(*dfs)

    def _scan(self, entries: Sequence[files.FileEntry]) -> DataFrame:
        paths = [files.literal_path(entry.path) for entry in entries]
        return _select_lines_with_file_name(
            self.spark.read.text(paths, lineSep=_LINE_SEPARATOR)
        )


def restore_log_folder(lines: DataFrame) -> LogFolder:
    """Rebuild the original log files from archived lines, in a new shared folder.

    A large file is written and compressed as part files in parallel. The parts are then
    concatenated, which still produces a valid gzip file.
    """
    spark = lines.sparkSession
    root = make_unique_path(spark, "logs")
    is_gzip = F.col("file_name").endswith(GZIP_SUFFIX)
    part_files = {}
    # Rebalancing cannot split one map task's output for a single key, so add a chunk ID to the key.
    # The low 33 bits of the generated ID are the row number within the partition.
    chunk_id = F.floor(F.monotonically_increasing_id() % 2**33 / _LINES_PER_RUN)
    for codec, condition in (("gzip", is_gzip), ("none", ~is_gzip)):
        chunked_df = (
            lines.filter(condition)
            .withColumn("run", chunk_id)
            .hint("rebalance", "file_name", "run")
        )
        writer = chunked_df.drop("run").write.partitionBy("file_name")
        writer.text(f"{root}/{codec}", compression=codec, lineSep=_LINE_SEPARATOR)
        for partition in files.list_folder(spark, f"{root}/{codec}"):
            if not partition.is_file:
                name = unquote(partition.name.removeprefix("file_name="))
                part_files[name] = [
                    part.path for part in files.list_folder(spark, partition.path)
                ]
    folder = LogFolder(spark, f"{root}/files")
    files.make_folder(spark, folder.path)
    for name, path in zip(
        part_files, files.concatenate_files(spark, list(part_files.values()), root)
    ):
        files.move(spark, path, f"{folder.path}/{name}")
    return folder

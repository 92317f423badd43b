"""Parse the raw logs once into a typed request table, and quarantine malformed lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.log_fields import parse_unsigned_int
from showtally.operators.frames import conform_to_schema
from showtally.session import with_options
from showtally.sinks.parquet import PartitionedTable, VersionedTable
from showtally.sources.access_log import parse_lines
from showtally.sources.inputs import Sources
from showtally.sources.log_folder import LogFolder, restore_log_folder
from showtally.workspace import make_unique_path

REQUEST_SCHEMA = (
    "file_name string, ts timestamp_ntz, day date, ip_addr string, token string, identity string,"
    " request string, status string, body_size bigint, http_referrer string, user_agent string,"
    " forwarded string"
)
_STORE_SCHEMA = f"{REQUEST_SCHEMA}, line string, kind string"
_REQUESTS, _QUARANTINE = "requests", "quarantine"


@dataclass(frozen=True)
class RequestStore(PartitionedTable):
    """Storage for the day-partitioned request table and the quarantined lines.

    Both are top-level partitions of one directory. A single write populates both, so the logs are
    decompressed and parsed once without caching.

    Within a day, each archive has its own partition. The live file's lines will be rotated into an
    archive, so they are stored separately and fully overwritten.
    """

    schema: str = _STORE_SCHEMA
    partition_by: tuple[str, ...] = ("kind", "day", "file_name")

    @property
    def live(self) -> VersionedTable:
        """The live file's table. The underscore prefix hides it from reads of the archived rows."""
        return VersionedTable(self.spark, f"{self.path}/_live")

    def _rows(self, kind: str) -> DataFrame:
        df = self.read()
        if next(self.live.newest_first(), None):
            df = df.unionByName(self.live.read(self.schema))
        return df.filter(F.col("kind") == kind)

    def requests(self) -> DataFrame:
        """Return one typed row per successfully parsed line."""
        return conform_to_schema(self._rows(_REQUESTS), REQUEST_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the file name and raw text of each malformed line."""
        return self._rows(_QUARANTINE).select("file_name", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``RequestStore`` row, tagged as a request or as quarantined."""
    is_malformed = F.col("ts").isNull()
    parsed = parse_lines(lines).withColumns(
        {
            "body_size": parse_unsigned_int("body_size"),
            "line": F.when(is_malformed, F.col("line")),
            "kind": F.when(is_malformed, _QUARANTINE).otherwise(_REQUESTS),
        }
    )
    return conform_to_schema(parsed, _STORE_SCHEMA)


def _unsorted_write_options(spark: SparkSession) -> dict[str, str]:
    """Return the options that let a task write its rows without sorting them.

    By default a task sorts by partition first, which buffers the entire decompressed archive.
    """
    return {
        # 31 days plus the quarantine fit. Beyond the limit, Spark sorts the task's remaining rows.
        "spark.sql.maxConcurrentOutputFileWriters": "33",
        # Each open file buffers one row group.
        "parquet.block.size": str(8 * 1024 * 1024),
        # Files stay open until their task ends, so two logs must not share a task.
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
    }


def ingest(logs: LogFolder, store: RequestStore) -> None:
    """Ingest each log file, overwriting its existing rows. Rows of deleted archives are retained.

    The live file is written first, so a failure between the two writes never leaves duplicates.
    Rows are not shuffled or sorted by day: a log spans few days, and each gets its own writer.
    """
    live, archives = logs.read_live_and_archives()
    with with_options(logs.spark, _unsorted_write_options(logs.spark)):
        store.live.publish(classify_lines(live), partition_by=store.partition_by)
        store.replace_partitions(classify_lines(archives))


def query_access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day-partitioned request table from a folder of plain and gzip logs."""
    logs = restore_log_folder(Sources.parquet(spark, data_dir).log_lines)
    store = RequestStore(spark, make_unique_path(spark, "requests"))
    ingest(logs, store)
    return store.requests()

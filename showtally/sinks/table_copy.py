"""A day-partitioned replica of a source table that supports atomic date range overwrites."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally import files
from showtally.operators.frames import union_by_name
from showtally.operators.series import date_range
from showtally.sinks.parquet import VersionedTable
from showtally.sources.schemas import EXTRACT_DAY_COLUMN, Table

_RANGE_SEPARATOR = "_to_"


class TableReplica:
    """The latest full snapshot, overlaid by incremental versions that each cover a date range.

    An incremental version replaces every day in its range, including days for which it has no rows,
    and becomes visible only once committed. Each one that is not fully superseded adds a scan to
    every read until the next full snapshot.
    """

    def __init__(self, spark: SparkSession, base_dir: str, table: Table):
        self._versions = VersionedTable(spark, f"{base_dir}/{table.name}")
        self._schema = f"{table.schema}, {EXTRACT_DAY_COLUMN} date"

    def replace(self, rows: DataFrame) -> None:
        """Publish ``rows`` as a new full snapshot."""
        self._publish(rows, "")

    def replace_days(self, rows: DataFrame, first_day: date, last_day: date) -> None:
        """Overwrite the inclusive date range with ``rows``. Requires an existing full snapshot."""
        self.read()
        self._publish(rows, f"{first_day}{_RANGE_SEPARATOR}{last_day}")

    def read(self) -> DataFrame:
        """Read each day's rows from the latest version that covers that day."""
        reader = self._versions.spark.read.schema(self._schema)
        version_dfs = []
        covered_days = set()
        for label, version_path in self._versions.newest_first():
            days = _parse_version_days(label)
            if days is None or days - covered_days:
                is_superseded = F.col(EXTRACT_DAY_COLUMN).isin(
                    sorted(covered_days & days if days else covered_days)
                )
                rows = reader.parquet(files.literal_path(version_path))
                version_dfs.append(
                    rows.filter(F.isnull(EXTRACT_DAY_COLUMN) | ~is_superseded)
                )
            if days is None:
                return union_by_name(*version_dfs)
            covered_days |= days
        raise FileNotFoundError(f"there is no full copy at {self._versions.path}")

    def _publish(self, rows: DataFrame, label: str) -> None:
        if EXTRACT_DAY_COLUMN in rows.columns:
            # Rebalance to coalesce small partitions into few files and split skewed days across tasks.
            self._versions.publish(
                rows.hint("rebalance", EXTRACT_DAY_COLUMN), label, [EXTRACT_DAY_COLUMN]
            )
        else:
            self._versions.publish(rows, label)


def _parse_version_days(label: str) -> set[date] | None:
    """Parse a version label into the days it covers, or return None for a full snapshot."""
    return (
        set(date_range(*map(date.fromisoformat, label.split(_RANGE_SEPARATOR))))
        if label
        else None
    )

"""An incremental summary of every room, used to find new hosts without rescanning all shows."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.times import DAY, WEEK, in_time_range, timestamp_lit
from showtally.metrics.hosts import get_first_shows
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.sinks.parquet import VersionedTable
from showtally.sources.inputs import Sources
from showtally.sources.schemas import SHOWS
from showtally.workspace import make_unique_path

_COMPACTED_PREFIX = "through-"
_STATE_SCHEMA = (
    "rid bigint, first_start timestamp_ntz, last_start timestamp_ntz, shows bigint,"
    " days array<date>"
)


@dataclass(frozen=True)
class RoomRegistry:
    """A table with one row per room, merged from named batches of shows arriving in any order.

    Each row stores the room's distinct show dates, because batches may overlap on a day. Shows with
    a null room id are aggregated into one extra row, which the daily report counts as a new host.
    """

    table: VersionedTable
    settling_time: timedelta = 2 * WEEK

    def merge(self, batch_name: str, shows: DataFrame) -> bool:
        """Merge a batch of shows and return True, or return False if it was already merged.

        The batch name is committed together with the merged rows, so the merge is idempotent.
        """
        merged_batches = self.table.labels()
        if batch_name in merged_batches:
            return False
        rooms = (
            filter_not_null(shows, "start_time")
            .groupBy("rid")
            .agg(
                F.min("start_time").alias("first_start"),
                F.max("start_time").alias("last_start"),
                F.count("*").alias("shows"),
                F.collect_set(F.to_date("start_time")).alias("days"),
            )
        )
        if merged_batches:
            rooms = (
                union_by_name(self.table.read(_STATE_SCHEMA), rooms)
                .groupBy("rid")
                .agg(
                    F.min("first_start").alias("first_start"),
                    F.max("last_start").alias("last_start"),
                    F.sum("shows").alias("shows"),
                    F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
                )
            )
        self.table.publish(rooms, label=batch_name)
        return True

    def rooms_through(self, sources: Sources, day: date) -> DataFrame:
        """Return ``first_start`` for at least all rooms seen through ``day``.

        Only recent shows are scanned. Days that the watermark (``day - settling_time``) has reached
        since the last call are first compacted into the registry, as a batch named after the last
        of them. Shows that arrive after their day has been compacted are ignored.
        """
        labels = [
            label
            for label in self.table.labels()
            if label.startswith(_COMPACTED_PREFIX)
        ]
        merged_through = (
            date.fromisoformat(max(labels).removeprefix(_COMPACTED_PREFIX))
            if labels
            else None
        )
        watermark = day - self.settling_time
        if merged_through is None or merged_through < watermark:
            batch = sources.read(
                SHOWS, merged_through and merged_through + DAY, watermark
            )
            self.merge(f"{_COMPACTED_PREFIX}{watermark}", batch)
            merged_through = watermark
        stored = self.table.read(_STATE_SCHEMA).withColumnRenamed(
            "first_start", "start_time"
        )
        return get_first_shows(
            union_by_name(
                stored,
                sources.read(
                    SHOWS, merged_through + DAY, max(day, merged_through + DAY)
                ),
            )
        )

    def read(self) -> DataFrame:
        """Return each room's first and last show time, show count and number of active days."""
        return filter_not_null(self.table.read(_STATE_SCHEMA), "rid").select(
            "rid",
            F.to_date("first_start").alias("first_day"),
            "first_start",
            "last_start",
            "shows",
            F.size("days").cast("long").alias("show_days"),
        )


def query_room_registry_merge(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 1),
    end: date = date(2024, 3, 1),
) -> DataFrame:
    """Return the room registry after merging out-of-order batches, including one duplicate."""
    shows = Sources.parquet(spark, data_dir).shows
    batches = {
        "period": shows.filter(in_time_range("start_time", start, end)),
        "later": shows.filter(F.col("start_time") >= timestamp_lit(end)),
        "earlier": shows.filter(F.col("start_time") < timestamp_lit(start)),
    }
    registry = RoomRegistry(
        VersionedTable(spark, make_unique_path(spark, "room-registry"))
    )
    for name in ("period", "later", "earlier", "period"):
        registry.merge(name, batches[name])
    return registry.read()

"""Join a stream of shows with a stream of games, regardless of arrival order.

Spark's stream-stream join would compare every show in a room with every game ever played there.
Instead, both are written to a state table with one row per day they overlap. A show and a game
within it always share a day, so a batch is joined only against state for its own rooms and days.

The rare interval that spans more than a week, such as one with a close time in 1970, is stored once
in a dedicated partition. Every batch checks that partition for its rooms, and a batch containing
such an interval reads all of that room's state within the interval's date range.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.functions.times import DAY, week_start
from showtally.operators.containment import first_games, select_game_bounds
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.series import collect_distinct_days
from showtally.sinks.keyed import LARGE_TABLE_BUCKETS, KeyedTable
from showtally.sinks.parquet import PartitionedTable
from showtally.sources.inputs import Sources
from showtally.sources.schemas import GAMES, SHOWS
from showtally.streaming.replay import replay_tables
from showtally.streaming.runner import StreamRunner
from showtally.workspace import materialize, make_unique_path

_TIME_COLUMNS = ("start_time", "close_time", "game_start", "game_end")
_LEDGER_SCHEMA = (
    f"rid bigint, {', '.join(f'{name} timestamp_ntz' for name in _TIME_COLUMNS)},"
    " day date, shelf string, batch bigint"
)
# The ``shelf`` partition value for long intervals. All other rows use the Monday of their week.
_LONG_SPAN_PARTITION = "long"
_MAX_SPAN_DAYS = 7


def match_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each interactive show's first game start, keyed by room and start."""
    schema = "rid bigint, start_time timestamp_ntz, first_game_start timestamp_ntz"
    return KeyedTable(
        spark, path, schema, ("rid", "start_time"), buckets=LARGE_TABLE_BUCKETS
    )


def union_shows_and_games(sources: Sources) -> DataFrame:
    """Union the shows and games that have a room. Each has nulls in the other's time columns."""
    shows = filter_not_null(sources.shows, "rid", "start_time").select(
        "rid", "start_time", "close_time"
    )
    return union_by_name(shows, select_game_bounds(sources.games))


@dataclass(frozen=True)
class ShowMatcher:
    """Updates ``matches`` incrementally, storing past shows and games at ``ledger_path``."""

    matches: KeyedTable
    ledger_path: str

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Add a ``union_shows_and_games`` batch to the state and upsert new or earlier matches."""
        first_day = F.to_date(F.least(*_TIME_COLUMNS))
        last_day = F.to_date(F.greatest(*_TIME_COLUMNS))
        is_long_span = F.datediff(last_day, first_day) > _MAX_SPAN_DAYS
        start_day = F.to_date(F.coalesce("start_time", "game_start"))
        days = F.when(is_long_span, F.array(start_day)).otherwise(
            F.sequence(first_day, last_day)
        )
        partition_key = F.when(is_long_span, _LONG_SPAN_PARTITION).otherwise(
            week_start("day").cast("string")
        )
        exploded_df = batch.withColumn("day", F.explode(days))
        new_state_df = exploded_df.withColumns(
            {"shelf": partition_key, "batch": F.lit(batch_id)}
        )
        self._ledger.replace_partitions(new_state_df.hint("rebalance", "day"))

        # Past shows and games are already matched, so a new row needs only the join's other side.
        short_span_df = exploded_df.filter(~is_long_span)
        is_show = F.col("start_time").isNotNull()
        lookup_keys = short_span_df.select(
            "rid", "day", (~is_show).alias("is_show")
        ).distinct()
        prior_state_df = self.filed(collect_distinct_days(short_span_df)).filter(
            F.col("batch") < batch_id
        )
        candidate_dfs = [
            batch.filter(~is_long_span),
            prior_state_df.withColumn("is_show", is_show).join(
                lookup_keys, lookup_keys.columns, "semi"
            ),
            self._ledger.read(only=[_LONG_SPAN_PARTITION]).join(
                batch.select("rid").distinct(), "rid", "semi"
            ),
        ]
        partition_bounds = (
            F.min(week_start(first_day)).cast("string"),
            F.max(last_day).cast("string"),
        )
        earliest, latest = batch.filter(is_long_span).agg(*partition_bounds).first()
        if earliest is not None:
            overlapping_partitions = [
                name for name in self._ledger.partitions() if earliest <= name <= latest
            ]
            rooms = batch.filter(is_long_span).select("rid").distinct()
            candidate_dfs.append(
                self._ledger.read(only=overlapping_partitions).join(
                    rooms, "rid", "semi"
                )
            )
        # Matching reads its shuffles several times. With a cached input, Spark would rerun them.
        intervals_df = materialize(
            union_by_name(*candidate_dfs).select("rid", *_TIME_COLUMNS)
        )
        matched_df = first_games(
            intervals_df, intervals_df.withColumnRenamed("rid", "room_id")
        )
        self.matches.accumulate(matched_df, {"first_game_start": F.min}, batch_id)

    def filed(self, days: Collection[date]) -> DataFrame:
        """Read the state for the given days, with one row per interval and ``day``.

        This includes every show and game that starts on one of those days.
        """
        partitions = {
            _LONG_SPAN_PARTITION,
            *(str(day - day.weekday() * DAY) for day in days),
        }
        return self._ledger.read(only=partitions).filter(F.col("day").isin(list(days)))

    @property
    def _ledger(self) -> PartitionedTable:
        spark = self.matches.spark
        return PartitionedTable(
            spark, self.ledger_path, _LEDGER_SCHEMA, ("shelf", "batch")
        )


def keep_interactive_shows(
    arriving: Sources, matches: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that upserts show-game matches after each batch, never dropping late data."""
    matcher = ShowMatcher(matches, f"{runner.folder}/ledger")
    return runner.for_each_batch(union_shows_and_games(arriving), matcher.absorb)


def query_stream_interactive_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay shows and games as streams and return the interactive shows with their first games."""
    matches = match_table(spark, make_unique_path(spark, "show-matches"))
    replay_tables(
        Sources.parquet(spark, data_dir),
        [SHOWS, GAMES],
        lambda arriving, runner: keep_interactive_shows(arriving, matches, runner),
    )
    return matches.read()

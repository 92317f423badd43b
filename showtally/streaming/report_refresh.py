"""Incrementally refresh the daily report from streamed logs, shows, games, gifts and payments.

Metrics that depend on a single day are running totals. Each micro-batch adds its rows and its new
distinct members, so old log lines, gifts and payments are never reread. Three metrics have
cross-day dependencies: a late show can change a room's first day, and a late game can make an
earlier show interactive. These use separate state tables, from which a micro-batch reads only its
own keys. Account metrics are recomputed once per stream start and hourly after that.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.functions.times import HOUR, timestamp_lit
from showtally.jobs.warehouse import Warehouse, create_temp_warehouse
from showtally.metrics.accounts import registrations
from showtally.metrics.hosts import get_first_shows, count_new_hosts
from showtally.operators.containment import SHOW_BOUNDS, select_game_bounds
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.operators.series import collect_distinct_days, on_days
from showtally.plans import increments
from showtally.plans.columns import DAILY_METRICS, metrics_to_ddl
from showtally.plans.daily import build_total_user_series, build_report_rows
from showtally.session import map_concurrently
from showtally.sinks.keyed import LARGE_TABLE_BUCKETS, KeyedTable
from showtally.sources.inputs import Sources
from showtally.sources.schemas import ACCESS_LOG, GAMES, GIFTS, PAYMENTS, SHOWS
from showtally.streaming.deduplication import deduplicate_batch
from showtally.streaming.interactive_shows import ShowMatcher, match_table
from showtally.streaming.replay import replay_tables
from showtally.streaming.runner import StreamRunner
from showtally.workspace import cached, materialize

STREAMED_TABLES = (ACCESS_LOG, SHOWS, GAMES, GIFTS, PAYMENTS)

_NEW_HOST_METRICS = ("new_compere", "new_hosts")
_RUNNING_TOTAL_AGGREGATES = dict.fromkeys(
    (*increments.ADDITIVE_METRICS, *increments.DISTINCT_METRICS, *_NEW_HOST_METRICS),
    F.sum,
)
_ACCOUNT_RECOUNT_INTERVAL = HOUR


def keep_report(
    arriving: Sources, warehouse: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Start a stream that upserts changed report rows per micro-batch. Late data is never dropped."""
    # A single query reads all five sources, so they share one checkpoint. Each source appears only
    # once in the plan, because Spark rescans a source for every branch that references it.
    activity_df = union_by_name(
        increments.build_table_activity(arriving),
        increments.build_log_activity(arriving),
    )
    return runner.for_each_batch(
        activity_df, _ReportRefresher(arriving, warehouse, runner.folder).absorb
    )


@dataclass
class _ReportRefresher:
    sources: Sources
    warehouse: Warehouse
    folder: str
    accounts: DataFrame | None = None
    counted_at: datetime = datetime.min

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_table = self._table(
            "day_totals",
            f"day date, {metrics_to_ddl(_RUNNING_TOTAL_AGGREGATES)}",
            "day",
        )
        interactive_table = self._table(
            "interactive", "day date, interactive_show bigint", "day"
        )

        def update_totals() -> None:
            increments_df = union_by_name(
                increments.get_additive_increments(batch_df),
                self._new_members(batch_df, batch_id),
                self._moved_arrivals(batch_df, batch_id),
            )
            totals_table.accumulate(increments_df, _RUNNING_TOTAL_AGGREGATES, batch_id)

        def update_interactive_shows() -> None:
            shows_df = filter_not_null(batch_df, "rid", "start_time").select(
                *SHOW_BOUNDS
            )
            # Cache these rows: matching scans them several times, and they are a small part of the batch.
            with cached(
                union_by_name(shows_df, select_game_bounds(batch_df))
            ) as shows_and_games_df:
                interactive_table.upsert(
                    self._recount_interactive(shows_and_games_df, batch_id), batch_id
                )

        with cached(batch_df):
            # Populate the cache first, so the batch is read and parsed once for all concurrent steps.
            batch_df.count()
            steps = (update_totals, update_interactive_shows, self._recount_accounts)
            map_concurrently(self.sources.spark, lambda step: step(), steps)
        self._publish(totals_table.read(), interactive_table.read(), self.accounts)

    def _table(self, name: str, schema: str, key: str, buckets: int = 1) -> KeyedTable:
        path = f"{self.folder}/{name}"
        return KeyedTable(self.sources.spark, path, schema, (key,), buckets=buckets)

    def _new_members(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's increments to the daily distinct counts."""
        occurrences_df = increments.get_member_occurrences(batch_df).select(
            *increments.MEMBER_KEY
        )
        new_members_df = deduplicate_batch(
            occurrences_df, "day", f"{self.folder}/members", batch_id
        )
        agg_exprs = (F.sum(name).alias(name) for name in increments.DISTINCT_METRICS)
        return (
            increments.get_member_increments(new_members_df)
            .groupBy("day")
            .agg(*agg_exprs)
        )

    def _moved_arrivals(self, shows_df: DataFrame, batch_id: int) -> DataFrame:
        """Update each room's first show and return the deltas to the daily new-host counts.

        A late show that moves a room's first day earlier decrements the day previously counted.
        """
        rooms_table = self._table(
            "rooms", "rid bigint, first_start timestamp_ntz", "rid", LARGE_TABLE_BUCKETS
        )
        rooms_table.accumulate(
            get_first_shows(shows_df), {"first_start": F.min}, batch_id
        )
        changed_df = rooms_table.changed_in(batch_id)
        previous_counts_df = count_new_hosts(
            rooms_table.rows_for(changed_df, before=batch_id)
        )
        return union_by_name(
            count_new_hosts(changed_df),
            previous_counts_df.withColumns({n: -F.col(n) for n in _NEW_HOST_METRICS}),
        )

    def _recount_accounts(self) -> None:
        """Recompute the account and device metrics if stale. Their sources are not streamed."""
        now = self.sources.settings.now()
        if now - self.counted_at >= _ACCOUNT_RECOUNT_INTERVAL:
            series_df = union_by_name(
                registrations(self.sources.accounts),
                build_total_user_series(self.sources),
            )
            self.accounts, self.counted_at = materialize(series_df), now

    def _recount_interactive(
        self, shows_and_games_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Recount interactive shows for the days affected by a new show or a new match."""
        matches_table = match_table(self.sources.spark, f"{self.folder}/matches")
        matcher = ShowMatcher(matches_table, f"{self.folder}/ledger")
        matcher.absorb(shows_and_games_df, batch_id)
        days = collect_distinct_days(
            union_by_name(shows_and_games_df, matches_table.changed_in(batch_id)),
            "start_time",
        )
        return (
            matcher.filed(days)
            .filter(F.col("day") == F.to_date("start_time"))
            .groupBy("day", *matches_table.keys)
            .count()
            .join(
                on_days(matches_table.read(), "start_time", days),
                list(matches_table.keys),
                "left_semi",
            )
            .groupBy("day")
            .agg(F.sum("count").alias("interactive_show"))
        )

    def _publish(self, totals_df: DataFrame, *other_series: DataFrame) -> None:
        """Upsert the report rows that differ from the stored ones.

        ``total_user`` has no history, so every day except the latest keeps its stored value.
        """
        days = collect_distinct_days(totals_df)
        if not days:
            return
        report_table = self.warehouse.report
        stored_df = report_table.read().select("id", *DAILY_METRICS)
        historical_total = F.when(
            F.col("processing_date") < max(days), F.col("stored_total")
        )
        changed_df = (
            build_report_rows(self.sources, days, totals_df, *other_series)
            .join(
                stored_df.select("id", F.col("total_user").alias("stored_total")),
                "id",
                "left",
            )
            .withColumn("total_user", F.coalesce(historical_total, "total_user"))
            .join(stored_df, stored_df.columns, "left_anti")
            .withColumn("update_time", timestamp_lit(self.sources.settings.now()))
        )
        report_table.upsert(materialize(changed_df))


def query_stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the five streamed sources out of order and return the stored daily report."""
    warehouse = create_temp_warehouse(spark)
    replay_tables(
        Sources.parquet(spark, data_dir),
        STREAMED_TABLES,
        lambda stream_sources, runner: keep_report(stream_sources, warehouse, runner),
    )
    return warehouse.report.read().drop("update_time")

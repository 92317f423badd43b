"""Command-line interface. Runs the scheduled daily report if no command is given."""

import argparse
import configparser
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from showtally import files
from showtally.catalog import all_queries
from showtally.jobs.daily import catch_up, upsert_report_days, run_daily
from showtally.jobs.defined_metrics import (
    InvalidDefinitionError,
    read_definitions,
    store_defined_metrics,
)
from showtally.jobs.extract import control_totals, extract_tables, refresh_days
from showtally.jobs.history import backfill_history, store_snapshots
from showtally.jobs.ingest import RequestStore, ingest
from showtally.jobs.restatement import restate_report
from showtally.jobs.room_registry import RoomRegistry
from showtally.jobs.takeover import take_over
from showtally.jobs.warehouse import Warehouse
from showtally.operators.series import date_range
from showtally.plans.schedule import (
    HISTORY_COMMANDS,
    FutureProcessingTimeError,
    resolve_reporting_day,
)
from showtally.session import build_session
from showtally.settings import OPTION_PREFIX, Settings
from showtally.sinks.parquet import VersionedTable
from showtally.sources.database import Database
from showtally.sources.inputs import Sources
from showtally.sources.log_faults import MalformedLogFileError
from showtally.sources.log_folder import LogFolder
from showtally.sources.schemas import (
    GAMES,
    GIFTS,
    PAYMENTS,
    SHOWS,
    SchemaMismatchError,
    Table,
)
from showtally.streaming import (
    gifts,
    identities,
    interactive_shows,
    payments,
    report_refresh,
)
from showtally.streaming.log_ingest import start_log_ingest_stream
from showtally.streaming.runner import StreamRunner

logger = logging.getLogger(__name__)


class UsageError(ValueError):
    """Raised when a command's options are missing or invalid."""


@dataclass
class CommandContext:
    """Options and resources for one CLI invocation. The Spark session is created lazily."""

    options: argparse.Namespace

    def required(self, name: str):
        """Return the value of a required option, raising ``UsageError`` if it is missing."""
        value = getattr(self.options, name)
        if value is None:
            raise UsageError(f"{self.options.command} needs --{name.replace('_', '-')}")
        return value

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, with command-line setting overrides applied."""
        spark = build_session(f"showtally {self.options.command}")
        for name in asdict(Settings()):
            if (value := getattr(self.options, name)) is not None:
                spark.conf.set(OPTION_PREFIX + name, value)
        return spark

    @cached_property
    def clock(self) -> datetime:
        """The time of this run in the business time zone."""
        return self.options.clock or Settings.from_session(self.spark).now()

    def days(self) -> list[date]:
        """Return the dates from ``--first-day`` through ``--last-day``."""
        first_day = self.required("first_day")
        last_day = self.required("last_day")
        if last_day < first_day:
            raise UsageError("--last-day is before --first-day")
        return date_range(first_day, last_day)

    def database(self, url: str) -> Database:
        """Return a database connection configured from the ``--jdbc-options`` file."""
        config = configparser.ConfigParser(interpolation=None)
        config.optionxform = str
        text = (
            Path(self.options.jdbc_options).read_text()
            if self.options.jdbc_options
            else ""
        )
        config.read_string(f"[jdbc]\n{text}")
        return Database(url, dict(config["jdbc"]))

    def sources(self, as_stored: bool = False) -> Sources:
        """Return the input tables."""
        location = self.required("tables")
        if location.startswith("jdbc:"):
            return Sources.database(self.spark, self.database(location))
        if self.options.extracted:
            return Sources.extract(self.spark, location)
        return Sources.parquet(self.spark, location, as_stored)

    def logs(self) -> LogFolder:
        """Return the log folder."""
        return LogFolder(self.spark, self.required("logs"))

    def log_stream(self) -> DataFrame:
        """Return a streaming DataFrame of lines from files arriving in the log folder."""
        return self.logs().stream(
            bool(self.options.interval), self.options.finished_logs
        )

    def sources_with_logs(self) -> Sources:
        """Return the input tables, with the request table or log folder if either is given."""
        sources = self.sources()
        if path := self.options.requests:
            if sources.settings.strict_logs:
                raise UsageError(
                    "--strict-logs needs the log files, and not --requests"
                )
            if not files.exists(self.spark, path):
                raise UsageError(f"no request table at {path}")
            return sources.with_requests(RequestStore(self.spark, path).requests())
        return (
            sources.with_log(self.logs().read_all()) if self.options.logs else sources
        )

    def arriving(self, *tables: Table) -> Sources:
        """Return the input tables, with ``tables`` read as streams from ``--inbox``."""
        return self.sources().with_streams(self.required("inbox"), tables)

    def warehouse(self) -> Warehouse:
        """Return the warehouse of output tables."""
        folder = self.required("target")
        url = self.options.report_database
        database = self.database(url) if url else None
        return Warehouse(self.spark, folder, database, dict(self.options.report_column))

    def output(self, table_factory: Callable, name: str):
        """Return an additional output table under ``--target``, next to the warehouse tables."""
        return table_factory(self.spark, f"{self.required('target')}/{name}")


def _run_daily(call: CommandContext) -> None:
    """Upsert the reporting day's 18 metrics."""
    job_args = (call.sources(), call.logs(), call.warehouse(), call.clock)
    registry = (
        RoomRegistry(call.output(VersionedTable, "rooms"))
        if call.options.registry
        else None
    )
    logger.info(
        "stored %s", run_daily(*job_args, call.options.processing_time, registry)
    )


def _run_history_backfill(call: CommandContext) -> None:
    """Backfill the 11-metric history for all days covered by the logs."""
    trim = not call.options.untrimmed
    backfill_history(call.sources_with_logs(), call.warehouse(), call.clock, trim)


def _run_range(call: CommandContext) -> None:
    """Upsert the daily report from --first-day through --last-day."""
    upsert_report_days(
        call.sources_with_logs(), call.warehouse(), call.days(), call.clock
    )


def _run_catch_up(call: CommandContext) -> None:
    """Upsert the days that were never finalized by a closing run."""
    catch_up(call.sources_with_logs(), call.warehouse(), call.clock).show()


def _run_snapshots(call: CommandContext) -> None:
    """Append point-in-time snapshots of the metrics as of each past run."""
    store_snapshots(call.sources_with_logs(), call.warehouse())


def _run_restate(call: CommandContext) -> None:
    """Restate log metrics from --first-day through --last-day to include late-arriving lines."""
    restate_report(call.sources_with_logs(), call.warehouse(), call.days()).show()


def _run_takeover(call: CommandContext) -> None:
    """Same as range, but also backfill null metrics in an existing table's earlier rows."""
    take_over(call.sources_with_logs(), call.warehouse(), call.days(), call.clock)


def _run_metrics(call: CommandContext) -> None:
    """Upsert the daily metrics that the --definitions file lists."""
    definitions = read_definitions(call.required("definitions"))
    store_defined_metrics(
        call.sources_with_logs(), definitions, call.warehouse().defined_metrics
    )


def _run_ingest(call: CommandContext) -> None:
    """Parse the log folder into the request table."""
    ingest(call.logs(), call.output(RequestStore, "requests"))


def _run_extract(call: CommandContext) -> None:
    """Copy the six operational tables into day-partitioned Parquet."""
    extract_tables(call.sources(as_stored=True), call.required("target"))
    totals_df = control_totals(call.spark, call.options.target)
    totals_df.groupBy("table_name").sum("row_count", "amount").show()


def _run_refresh(call: CommandContext) -> None:
    """Refresh an existing extract for --first-day through --last-day only."""
    days = call.days()
    refresh_days(
        call.sources(as_stored=True), call.required("target"), days[0], days[-1]
    )


STREAMS = {
    "report": lambda call, runner: report_refresh.keep_report(
        call.arriving(SHOWS, GAMES, GIFTS, PAYMENTS).with_log(call.log_stream()),
        call.warehouse(),
        runner,
    ),
    "identities": lambda call, runner: identities.keep_identity_counts(
        call.sources().with_log(call.log_stream()),
        call.warehouse().identity_counts,
        runner,
    ),
    "day-close": lambda call, runner: identities.close_days(
        call.sources().with_log(call.log_stream()), call.warehouse().closed_days, runner
    ),
    "requests": lambda call, runner: start_log_ingest_stream(
        call.log_stream(), call.output(RequestStore, "streamed_requests"), runner
    ),
    "gift-windows": lambda call, runner: gifts.start_gift_window_stream(
        call.arriving(GIFTS), call.output(gifts.window_table, "gift_windows"), runner
    ),
    "gift-combos": lambda call, runner: gifts.keep_gift_combos(
        call.arriving(GIFTS), call.output(gifts.run_table, "gift_runs"), runner
    ),
    "payer-totals": lambda call, runner: payments.keep_payer_totals(
        call.arriving(PAYMENTS),
        call.output(payments.payer_table, "payer_totals"),
        runner,
    ),
    "interactive-shows": lambda call, runner: interactive_shows.keep_interactive_shows(
        call.arriving(SHOWS, GAMES),
        call.output(interactive_shows.match_table, "interactive_shows"),
        runner,
    ),
}


def _select_by_name(call: CommandContext, choices: dict[str, Callable]) -> Callable:
    if call.options.name not in choices:
        raise UsageError(f"{call.options.command} needs one of: {', '.join(choices)}")
    return choices[call.options.name]


def _run_stream(call: CommandContext) -> None:
    """Run the streaming job NAME."""
    job = _select_by_name(call, STREAMS)
    stream_dir = f"{call.required('target')}/streams/{call.options.name}"
    job(call, StreamRunner(stream_dir, call.options.interval)).awaitTermination()


def _run_query(call: CommandContext) -> None:
    """Show the first rows of the query NAME, or write the full result to a new --target folder."""
    query = _select_by_name(call, all_queries())
    data_dir = call.required("tables")
    result_df = query(call.spark, data_dir)
    if call.options.target:
        result_df.write.parquet(call.options.target)
    else:
        result_df.show(truncate=False)


def _list_queries(_: CommandContext) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


COMMANDS = {
    "daily": _run_daily,
    **dict.fromkeys(HISTORY_COMMANDS, _run_history_backfill),
    "range": _run_range,
    "catch-up": _run_catch_up,
    "snapshots": _run_snapshots,
    "restate": _run_restate,
    "take-over": _run_takeover,
    "metrics": _run_metrics,
    "ingest": _run_ingest,
    "extract": _run_extract,
    "refresh": _run_refresh,
    "stream": _run_stream,
    "query": _run_query,
    "list": _list_queries,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="showtally",
        description="\n".join(
            f"{name:<10} {handler.__doc__}" for name, handler in COMMANDS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("command", nargs="?", default="daily", choices=COMMANDS, metavar="COMMAND")
    add(
        "name",
        nargs="?",
        metavar="NAME",
        help=f"a query, or a stream: {', '.join(STREAMS)}",
    )
    add("--tables", help="folder of NAME.parquet tables, or a JDBC URL")
    add("--extracted", action="store_true", help="--tables is a folder made by extract")
    add("--logs", help="the web server's log folder")
    add(
        "--requests",
        help="the table made by ingest, to read in place of the whole log folder",
    )
    add("--inbox", help="folder in whose NAME subfolders streamed Parquet files arrive")
    add("--target", help="folder of the output tables")
    add(
        "--report-database",
        help="JDBC URL of the daily and history tables, if not in --target",
    )
    add(
        "--report-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "NAME"),
        help="the report table's own name for a column; may be repeated",
    )
    add("--definitions", help="TOML file of further daily metrics")
    add(
        "--registry",
        action="store_true",
        help="remember rooms, and read only recent shows",
    )
    add(
        "--finished-logs",
        action="store_true",
        help="nothing rotates, so stream the live file too",
    )
    add("--jdbc-options", help="file of key=value lines, such as user and password")
    add(
        "--clock",
        type=datetime.fromisoformat,
        help="the time of this run (default: now)",
    )
    add(
        "--processing-time",
        type=datetime.fromisoformat,
        help="report as at this earlier time",
    )
    add("--first-day", type=date.fromisoformat)
    add("--last-day", type=date.fromisoformat)
    add(
        "--untrimmed",
        action="store_true",
        help="keep the history from before the logs begin",
    )
    add(
        "--interval",
        help="keep a stream running, with a batch every so often: '5 minutes'",
    )
    for name, default in asdict(Settings()).items():
        default_text = ",".join(default) if isinstance(default, tuple) else default
        flag_kwargs = (
            {"action": "store_const", "const": "true"} if default is False else {}
        )
        add(
            f"--{name.replace('_', '-')}",
            metavar="VALUE",
            help=f"default: {default_text}",
            **flag_kwargs,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exit with status 2 on a usage error and 1 on malformed log files."""
    parser = _build_parser()
    call = CommandContext(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        if call.options.processing_time:
            resolve_reporting_day(call.clock, call.options.processing_time)
        COMMANDS[call.options.command](call)
    except (
        UsageError,
        FutureProcessingTimeError,
        SchemaMismatchError,
        InvalidDefinitionError,
    ) as error:
        parser.error(str(error))
    except MalformedLogFileError as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    return 0

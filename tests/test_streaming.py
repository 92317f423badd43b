"""Test streaming jobs with late data, varying micro-batch boundaries and failures."""

from collections import Counter
from datetime import date, datetime
from itertools import count, product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from showtally.functions.times import SECOND
from showtally.jobs.ingest import RequestStore
from showtally.jobs.warehouse import Warehouse
from showtally.operators.frames import literal_frame
from showtally.operators.salting import BROADCAST_ROWS_OPTION
from showtally.plans.increments import DISTINCT_METRICS, ADDITIVE_METRICS
from showtally.sources.log_folder import LogFolder
from showtally.sources.schemas import ACCESS_LOG, GAMES, GIFTS, PAYMENTS, SHOWS
from showtally.streaming import interactive_shows
from showtally.streaming.deduplication import deduplicate_batch
from showtally.streaming.gifts import filter_combos, keep_gift_combos, run_table
from showtally.streaming.identities import close_days, keep_identity_counts
from showtally.streaming.interactive_shows import keep_interactive_shows, match_table
from showtally.streaming.log_ingest import start_log_ingest_stream
from showtally.streaming.payments import keep_payer_totals, payer_table
from showtally.streaming.report_refresh import STREAMED_TABLES, keep_report
from showtally.streaming.runner import StreamRunner
from tests.comparison import assert_rows_equal
from tests.tables import (
    LAUNCH_REQUEST,
    make_account_key,
    at,
    make_log_line,
    token,
    write_log_files,
    write_rows,
)


class FailBeforeCommitRunner(StreamRunner):
    """Runner that fails after writing a batch but before committing it to the checkpoint."""

    def for_each_batch(self, df, write_batch, mode="update"):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        return super().for_each_batch(df, write_and_fail, mode)


class StreamingJobHarness:
    """Writes input files for a streaming job and runs the job on the available data."""

    def __init__(self, sources, base_dir):
        self.folder, self.numbers = base_dir, count()
        for table in STREAMED_TABLES:
            (base_dir / table.name).mkdir(parents=True)
        self.arriving = sources.with_streams(str(base_dir), STREAMED_TABLES)

    def deliver(self, table, *rows):
        write_rows(
            self.folder / table.name / f"{next(self.numbers)}.parquet", table, rows
        )

    def run(self, job, target, runner_cls=StreamRunner):
        job(
            self.arriving, target, runner_cls(str(self.folder / "job"))
        ).awaitTermination()

    def run_twice(self, job, target):
        with pytest.raises(StreamingQueryException, match="stopped"):
            self.run(job, target, FailBeforeCommitRunner)
        self.run(job, target)


@pytest.fixture
def inbox(sources_of, tmp_path):
    sources = sources_of(
        users=[(make_account_key(1), 0, 5)], device=[(5, '{"app_id":"example.app"}')]
    )
    return StreamingJobHarness(sources, tmp_path / "inbox")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def launch(file_name, time, device):
    return file_name, make_log_line(at(time), LAUNCH_REQUEST, token(device))


def test_identity_counts_include_late_data_and_rewrite_only_affected_partitions(
    inbox, warehouse
):
    counts_table = warehouse.identity_counts
    inbox.deliver(ACCESS_LOG, launch("a", "03-01", 1), launch("a", "03-09", 1))
    inbox.run(keep_identity_counts, counts_table)
    unaffected_files = counts_table.read(only=[date(2024, 3, 9)]).inputFiles()
    inbox.deliver(ACCESS_LOG, launch("b", "03-01", 1), launch("b", "03-01", 2))
    inbox.run_twice(keep_identity_counts, counts_table)
    assert_rows_equal(
        counts_table.read(), [(date(2024, 3, 1), 0, 2), (date(2024, 3, 9), 0, 1)]
    )
    assert counts_table.read(only=[date(2024, 3, 9)]).inputFiles() == unaffected_files


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3]], [[0], [1], [2, 3]]])
def test_days_are_finalized_by_log_file_regardless_of_batch_boundaries(
    spark, inbox, warehouse, batches
):
    files = [
        [
            launch("access.log-1", "03-01 10:00", "a"),
            launch("access.log-1", "03-02 00:59:59", "d"),
        ],
        [
            launch("access.log-2", "03-02 01:00", "e"),
            launch("access.log-2", "03-01 11:00", "b"),
        ],
        [
            launch("access.log-3", "03-01 12:00", "late"),
            launch("access.log-3", "03-02 09:00", "f"),
        ],
        [
            launch("access.log", "03-05 09:00", "open"),
            launch("access.log", "03-02 10:00", "g"),
        ],
    ]
    for batch in batches:
        inbox.deliver(
            ACCESS_LOG, *(line for file_index in batch for line in files[file_index])
        )
        inbox.run_twice(close_days, warehouse.closed_days)
    assert_rows_equal(
        warehouse.closed_days.read(),
        [(date(2024, 3, 1), 0, 2), (date(2024, 3, 2), 0, 4)],
    )
    state_df = spark.read.format("statestore").load(
        str(inbox.folder / "job" / "progress")
    )
    assert_rows_equal(state_df.select("key.identity").dropna(), [("open",)])


def test_late_gift_merges_two_combos_across_midnight(spark, inbox, tmp_path):
    runs_table = run_table(spark, str(tmp_path / "runs"))
    start = at("03-01 23:59:30")

    def make_gifts(*offsets):
        return [("a", 1, start + offset * SECOND, "vcy", 2) for offset in offsets]

    def make_combo(first_offset, last_offset, gift_count):
        return (
            "a",
            1,
            start + first_offset * SECOND,
            start + last_offset * SECOND,
            gift_count,
            2 * gift_count,
        )

    inbox.deliver(GIFTS, *make_gifts(0, 0, 10, 70, 71, 72, 103))
    inbox.run(keep_gift_combos, runs_table)
    assert_rows_equal(
        filter_combos(runs_table), [make_combo(0, 10, 3), make_combo(70, 72, 3)]
    )
    inbox.deliver(GIFTS, *make_gifts(40))
    inbox.run_twice(keep_gift_combos, runs_table)
    assert_rows_equal(filter_combos(runs_table), [make_combo(0, 72, 7)])
    inbox.deliver(GIFTS, *make_gifts(-30, 90))
    inbox.run(keep_gift_combos, runs_table)
    assert_rows_equal(filter_combos(runs_table), [make_combo(-30, 103, 10)])


def test_payments_are_deduplicated_across_batches(spark, inbox, tmp_path):
    payers_table = payer_table(spark, str(tmp_path / "payers"))
    payment = (make_account_key(1), 30, at("03-09"))
    inbox.deliver(PAYMENTS, payment, ("guest", 5, at("03-09")))
    inbox.run(keep_payer_totals, payers_table)
    inbox.deliver(
        PAYMENTS,
        payment,
        (make_account_key(1), -10, at("01-01")),
        (make_account_key(1), None, None),
    )
    inbox.run_twice(keep_payer_totals, payers_table)
    assert_rows_equal(
        payers_table.read(),
        [
            (make_account_key(1), True, 2, 20, at("01-01"), at("03-09")),
            ("guest", False, 1, 5, at("03-09"), at("03-09")),
        ],
    )


def test_late_shows_and_games_update_other_report_dates(inbox, warehouse, sources_of):
    def read_report():
        columns = [
            "new_compere",
            "total_compere",
            "interactive_show",
            "vcy_received",
            "total_user",
        ]
        return warehouse.report.read().select(F.day("processing_date"), *columns)

    gift = ("a", 1, at("03-07"), "vcy", 4)
    inbox.deliver(SHOWS, (1, at("03-03 23:00"), at("03-04 01:00"), "live"))
    inbox.deliver(GIFTS, gift)
    inbox.run(keep_report, warehouse)
    assert_rows_equal(read_report(), [(3, 1, 1, 0, 0, 1), (7, 0, 1, 0, 4, 1)])
    # Deleting the account before the restart must not change total_user for days already reported.
    inbox.arriving = sources_of().with_streams(str(inbox.folder), STREAMED_TABLES)
    inbox.deliver(SHOWS, (1, at("03-01"), None, "live"), (2, at("03-01"), None, "live"))
    inbox.deliver(GAMES, (1, 1, at("03-04 00:10"), at("03-04 00:20")))
    inbox.deliver(GIFTS, gift)
    inbox.run_twice(keep_report, warehouse)
    assert_rows_equal(
        read_report(),
        [
            (1, 2, 2, 0, 0, 0),
            (3, 0, 2, 1, 0, 1),
            (4, 0, 2, 0, 0, 0),
            (7, 0, 2, 0, 8, 0),
        ],
    )


def test_report_computes_distinct_counts_without_state_store(inbox, warehouse):
    inbox.deliver(ACCESS_LOG, launch("a", "03-01", 1), launch("a", "03-01", 1))
    inbox.run(keep_report, warehouse)
    anonymous_launch = ("b", make_log_line(at("03-02"), LAUNCH_REQUEST, "-"))
    inbox.deliver(
        ACCESS_LOG, launch("b", "03-01", 1), launch("b", "03-01", 2), anonymous_launch
    )
    inbox.run(keep_report, warehouse)
    assert_rows_equal(
        warehouse.report.read().select(F.day("processing_date"), "dau"),
        [(1, 2), (2, 0)],
    )
    assert not (inbox.folder / "job" / "progress" / "state").exists()


def test_report_batch_reads_each_row_once_with_nulls_and_duplicates(inbox, warehouse):
    start, end = at("03-01 10:00"), at("03-01 11:00")
    show = (1, start, end, "live")
    game = (1, 1, start, end)
    gift = ("a", 1, start, "vcy", 4)
    # Synthetic log lines: a duplicated launch and a launch with no device ID.
    lines = [launch("a", "03-01", 1)] * 2 + [
        ("a", make_log_line(at("03-04"), LAUNCH_REQUEST, "-"))
    ]
    rows_by_table = {
        SHOWS: [show, show, (None, start, end, "paid"), (2, start, end, None)],
        GAMES: [game, game, (None, 2, start, end), (2, 2, start, None)],
        GIFTS: [
            gift,
            gift,
            (None, 2, start, "vfc", 1),
            (None, None, at("03-02"), None, None),
        ],
        PAYMENTS: [("", None, start), (None, 5, start), (None, None, at("03-03"))],
        ACCESS_LOG: lines,
    }
    for table, rows in rows_by_table.items():
        inbox.deliver(table, *rows)
    query = keep_report(
        inbox.arriving, warehouse, StreamRunner(str(inbox.folder / "job"))
    )
    query.awaitTermination()
    metrics = ("interactive_show", *ADDITIVE_METRICS, *DISTINCT_METRICS)
    empty_days = [(day, *[0] * len(metrics)) for day in (2, 3, 4)]
    assert_rows_equal(
        warehouse.report.read().select(F.day("processing_date"), *metrics),
        [(1, 2, 2, 1, 2, 2, 8, 1, 5, 2, 2, 1, 1, 0, 1), *empty_days],
    )
    assert query.recentProgress[0].numInputRows == sum(map(len, rows_by_table.values()))


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicate_batch_reads_only_matching_week_partitions(
    spark, tmp_path, set_option, broadcast_rows
):
    set_option(BROADCAST_ROWS_OPTION, broadcast_rows)

    def deduplicate(batch_id, *rows):
        batch_df = literal_frame(spark, rows, "day date, name string")
        return deduplicate_batch(batch_df, "day", str(tmp_path), batch_id)

    old_day, day = date(2024, 1, 1), date(2024, 3, 1)
    seen_rows = [(day, "a"), (day, None), (None, "a")]
    assert_rows_equal(
        deduplicate(0, *seen_rows, *seen_rows, (old_day, "a")),
        [*seen_rows, (old_day, "a")],
    )
    # Corrupt another week's partition so the batch fails if that partition is read.
    next(tmp_path.glob(f"shelf={old_day}/batch=0/*.parquet")).write_text("not parquet")
    for _ in range(2):
        assert_rows_equal(deduplicate(1, *seen_rows, (day, ""), (day, "")), [(day, "")])
    assert_rows_equal(deduplicate(2, *seen_rows, (day, "")), [])
    assert_rows_equal(deduplicate(3), [])


def test_new_game_is_matched_without_reprocessing_previous_games(
    spark, inbox, monkeypatch
):
    game_counts = []
    original_first_games = interactive_shows.first_games

    def spy_first_games(shows_df, games_df):
        game_counts.append(games_df.filter("game_start IS NOT NULL").count())
        return original_first_games(shows_df, games_df)

    def make_game(hour):
        return 1, 1, at(f"03-01 {hour}:00"), at(f"03-01 {hour}:30")

    monkeypatch.setattr(interactive_shows, "first_games", spy_first_games)
    matches_table = match_table(spark, str(inbox.folder / "matches"))
    inbox.deliver(SHOWS, (1, at("03-01 10:00"), at("03-01 20:00"), "live"))
    inbox.deliver(GAMES, make_game(12), make_game(13))
    inbox.run(keep_interactive_shows, matches_table)
    inbox.deliver(GAMES, make_game(11))
    inbox.run(keep_interactive_shows, matches_table)
    assert_rows_equal(matches_table.read(), [(1, at("03-01 10:00"), at("03-01 11:00"))])
    assert game_counts == [2, 1]


def test_extreme_timestamps_are_matched_with_bounded_partition_count(
    spark, inbox, warehouse
):
    rng = Random(3)
    extreme_times = [datetime(1970, 1, 1), datetime(9999, 12, 31, 23)]
    times = extreme_times + [
        at(f"03-{day} {hour}:00") for day in ("01", "02", "20") for hour in (10, 11)
    ]
    shows = [(rng.randrange(25), *rng.choices(times, k=2), "live") for _ in range(90)]
    games = [(rng.randrange(25), 1, *rng.choices(times, k=2)) for _ in range(60)]
    runner = StreamRunner(str(inbox.folder / "matching"))
    matches_table = match_table(spark, str(inbox.folder / "matches"))
    for batch_index in range(3):
        inbox.deliver(SHOWS, *shows[batch_index::3])
        inbox.deliver(GAMES, *games[batch_index::3])
        inbox.run(keep_report, warehouse)
        keep_interactive_shows(inbox.arriving, matches_table, runner).awaitTermination()
    first_games = {}
    for (show_room, show_start, show_end, _), (
        game_room,
        _,
        game_start,
        game_end,
    ) in product(shows, games):
        if show_room == game_room and game_start >= show_start and game_end <= show_end:
            first_games[show_room, show_start] = min(
                game_start, first_games.get((show_room, show_start), game_start)
            )
    assert_rows_equal(
        matches_table.read(),
        [(*key, first_start) for key, first_start in first_games.items()],
    )
    expected_counts = Counter(
        show[1].date() for show in shows if show[:2] in first_games
    )
    report_df = warehouse.report.read().select("processing_date", "interactive_show")
    assert_rows_equal(
        report_df.filter("interactive_show > 0"), list(expected_counts.items())
    )
    assert len(list((inbox.folder / "matching" / "ledger").glob("shelf=*"))) <= 5


def test_log_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    lines = [
        launch("access.log-1.gz", "03-01", 1),
        ("access.log-1.gz", ""),
        ("error.log", "x"),
    ]
    logs = LogFolder(spark, write_log_files(tmp_path / "logs", lines))
    store = RequestStore(spark, str(tmp_path / "store"))
    runner = StreamRunner(str(tmp_path / "job"))
    start_log_ingest_stream(logs.stream(), store, runner).awaitTermination()
    # Delete the checkpoint's commit files to replay the batch, simulating a failure just before commit.
    for commit_file in (tmp_path / "job" / "progress" / "commits").iterdir():
        commit_file.unlink()
    write_log_files(tmp_path / "logs", [launch("access.log-2", "03-01", 2)])
    start_log_ingest_stream(logs.stream(), store, runner).awaitTermination()
    assert_rows_equal(store.requests().select("identity"), [("1",), ("2",)])
    assert_rows_equal(store.quarantine(), [("access.log-1.gz", "")])


def test_running_stream_ingests_new_files(spark, tmp_path):
    logs = LogFolder(spark, write_log_files(tmp_path / "logs", []))
    store = RequestStore(spark, str(tmp_path / "store"))
    runner = StreamRunner(str(tmp_path / "job"), interval="1 second")
    query = start_log_ingest_stream(logs.stream(continuous=True), store, runner)
    try:
        for device_id, file_name in enumerate(["access.log-1.gz", "access.log-[2]"]):
            write_log_files(
                tmp_path / "unfinished", [launch(file_name, "03-01", device_id)]
            )
            (tmp_path / "unfinished" / file_name).rename(tmp_path / "logs" / file_name)
        # The first call may return based on a directory listing that started before the files existed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(store.requests().select("identity"), [("0",), ("1",)])

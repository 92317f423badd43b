"""End-to-end CLI tests, from input files to output tables."""

import pytest

from showtally import cli
from showtally.jobs.warehouse import Warehouse
from showtally.sources.schemas import OPERATIONAL_TABLES
from tests.comparison import assert_rows_equal
from tests.tables import (
    LAUNCH_REQUEST,
    LOGIN_REQUEST,
    at,
    make_log_line,
    token,
    write_log_files,
    write_rows,
    write_tables,
)
from tests.worked_example import (
    EXPECTED_DAILY_VALUES,
    DAY,
    DAY_ID,
    EXPECTED_HISTORY_ROWS,
    TABLES,
)

SINGLE_DAY_ARGS = ("--first-day", str(DAY), "--last-day", str(DAY))


@pytest.fixture
def target(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, str(target))


@pytest.fixture
def run(spark, tmp_path, target, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark.newSession())
    tables_dir = write_tables(tmp_path / "tables", **TABLES | {"access_log": []})
    logs_dir = write_log_files(tmp_path / "logs", TABLES["access_log"])
    path_args = ["--tables", tables_dir, "--logs", logs_dir, "--target", str(target)]
    return lambda *arguments: cli.main([*path_args, *arguments])


def test_default_command_upserts_day_and_logs_every_run(run, warehouse):
    assert run("--clock", "2024-03-03 00:05") == 0
    assert (
        run("--clock", "2024-03-05 09:00", "--processing-time", "2024-03-02 12:00") == 0
    )
    first, second = (
        (DAY_ID, at(run_time), DAY, *EXPECTED_DAILY_VALUES.values())
        for run_time in ("03-03 00:05", "03-05 09:00")
    )
    assert_rows_equal(warehouse.report.read(), [second])
    assert_rows_equal(warehouse.run_log.read(), [first, second])


def test_summarize_and_its_alias_insert_each_day_once(run, warehouse):
    run("summarize", "--clock", "2024-03-05 09:00")
    run("s", "--clock", "2024-03-05 10:00")
    expected = [(at("03-05 09:00"), *row) for row in EXPECTED_HISTORY_ROWS]
    assert_rows_equal(warehouse.history.read().drop("id"), expected)


def test_range_reads_from_extract_and_request_table(run, warehouse, tmp_path):
    extract_dir = str(tmp_path / "copies")
    run("extract", "--target", extract_dir)
    run("ingest", "--target", extract_dir)
    day_args = ["--first-day", str(DAY), "--last-day", str(DAY)]
    run(
        "range",
        "--tables",
        extract_dir,
        "--extracted",
        "--requests",
        f"{extract_dir}/requests",
        *day_args,
    )
    stored_df = warehouse.report.read().drop("update_time")
    assert_rows_equal(stored_df, [(DAY_ID, DAY, *EXPECTED_DAILY_VALUES.values())])


def test_restate_updates_only_log_metrics(run, warehouse, tmp_path):
    run("--clock", "2024-03-03 00:05")
    late_line = (
        "access.log-20240309.gz",
        make_log_line(at("03-02 12:00"), LAUNCH_REQUEST, token("late")),
    )
    write_log_files(tmp_path / "logs", [late_line])
    run(
        "restate",
        "--first-day",
        "2024-03-01",
        "--last-day",
        str(DAY),
        "--clock",
        "2024-03-10",
    )
    expected = EXPECTED_DAILY_VALUES | {"dau": 2}
    assert_rows_equal(
        warehouse.report.read(), [(DAY_ID, at("03-03 00:05"), DAY, *expected.values())]
    )


def test_catch_up_recomputes_restated_partial_day(run, warehouse, tmp_path):
    partial_tables_dir = write_tables(
        tmp_path / "morning", **TABLES | {"payment_history": []}
    )
    run("--clock", "2024-03-02 11:05", "--tables", partial_tables_dir)
    late_line = (
        "access.log-20240309.gz",
        make_log_line(at("03-02 12:00"), LAUNCH_REQUEST, token("late")),
    )
    write_log_files(tmp_path / "logs", [late_line])
    run("restate", *SINGLE_DAY_ARGS, "--clock", "2024-03-10")
    run("catch-up", "--clock", "2024-03-11")
    expected = EXPECTED_DAILY_VALUES | {"dau": 2}
    assert_rows_equal(
        warehouse.report.read(), [(DAY_ID, at("03-11"), DAY, *expected.values())]
    )


def test_restate_skips_days_with_incomplete_logs(run, warehouse, tmp_path, caplog):
    run("--clock", "2024-03-03 00:05")
    late_lines = [
        ("access.log", make_log_line(at("03-02 12:00"), LAUNCH_REQUEST, token(n)))
        for n in range(3)
    ]
    run(
        "restate",
        *SINGLE_DAY_ARGS,
        "--logs",
        write_log_files(tmp_path / "aged", late_lines),
    )
    assert f"not restated, as logs are missing: {DAY}" in caplog.text
    assert_rows_equal(warehouse.report.read().select("user_logined", "dau"), [(2, 1)])


def test_strict_mode_reports_malformed_file_and_writes_nothing(
    run, target, tmp_path, capsys
):
    def run_expecting_failure(*arguments):
        with pytest.raises(SystemExit) as exc_info:
            run(*arguments, "--strict-logs")
        assert exc_info.value.code == 1 and not target.exists()
        return capsys.readouterr().err

    # Synthetic malformed input: first a token without a separator, then an invalid date.
    bad_token_line = make_log_line(at("03-03 01:00"), LOGIN_REQUEST, "x" * 40)
    write_log_files(tmp_path / "logs", [("access.log-20240303.gz", bad_token_line)])
    assert "access.log-20240303.gz" in run_expecting_failure(
        "--clock", "2024-03-03 00:05"
    )
    assert run("summarize", "--strict-logs", "--target", str(tmp_path / "other")) == 0
    write_log_files(
        tmp_path / "logs", [("access.log-1", "a b c [30/Feb/2024:00:00:00")]
    )
    assert "access.log-1 " in run_expecting_failure(
        "summarize"
    ) and "access.log-1 " in run_expecting_failure("range", *SINGLE_DAY_ARGS)


def test_take_over_applies_column_mapping(run, spark, target):
    run("take-over", *SINGLE_DAY_ARGS, "--report-column", "dau", "actives")
    assert_rows_equal(
        spark.read.parquet(str(target / "daily_statistics")).select("actives"), [(1,)]
    )


def test_refreshed_extract_with_registry_produces_same_report(run, warehouse, tmp_path):
    extract_dir = str(tmp_path / "copies")
    stale_tables_dir = write_tables(
        tmp_path / "outdated", **TABLES | {"income_log": []}
    )
    run("extract", "--tables", stale_tables_dir, "--target", extract_dir)
    run("refresh", *SINGLE_DAY_ARGS, "--target", extract_dir)
    run(
        "--tables",
        extract_dir,
        "--extracted",
        "--registry",
        "--clock",
        "2024-03-03 00:05",
    )
    stored_df = warehouse.report.read().drop("update_time")
    assert_rows_equal(stored_df, [(DAY_ID, DAY, *EXPECTED_DAILY_VALUES.values())])


def test_metric_can_be_added_through_config(run, warehouse, tmp_path):
    fields = 'name = "games"\nsource = "game_bonus_stats"\ntime = "game_start"\nmeasure = "rows"'
    (tmp_path / "metrics.toml").write_text(f"[[metric]]\n{fields}")
    run("metrics", "--definitions", str(tmp_path / "metrics.toml"))
    assert_rows_equal(
        warehouse.defined_metrics.read().filter(f"day = '{DAY}'"), [(DAY, "games", 3)]
    )


def test_stream_stores_each_line_once_across_log_rotation(run, spark, target, tmp_path):
    run("stream", "requests")
    rotated_lines = [
        ("access.log-3.gz", line)
        for name, line in TABLES["access_log"]
        if name == "access.log"
    ]
    write_log_files(
        tmp_path / "logs", [*rotated_lines, ("access.log", "still growing")]
    )
    run("stream", "requests")
    assert spark.read.parquet(str(target / "streamed_requests")).count() == 9


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("catch-up", "daily_statistics", 1),
        ("snapshots", "metric_snapshots", 3),
        ("stream report", "daily_statistics", 4),
        ("stream identities", "identity_counts", 2),
        ("stream day-close", "closed_days", 1),
        ("stream requests", "streamed_requests", 9),
        ("stream gift-windows", "gift_windows", 10),
        ("stream gift-combos", "gift_runs", 5),
        ("stream payer-totals", "payer_totals", 2),
        ("stream interactive-shows", "interactive_shows", 2),
    ],
)
def test_each_command_populates_its_table(
    run, spark, tmp_path, target, command, table, rows
):
    inbox = tmp_path / "inbox"
    for source in OPERATIONAL_TABLES:
        write_rows(inbox / source.name / "first.parquet", source, TABLES[source.name])
    run(*command.split(), "--inbox", str(inbox), "--finished-logs")
    assert spark.read.parquet(str(target / table)).count() == rows


def test_queries_are_listed_and_run_by_name(run, spark, target, capsys):
    run("list")
    assert "total_users: The number of accounts" in capsys.readouterr().out
    run("query", "total_users")
    assert_rows_equal(spark.read.parquet(str(target)), [(2,)])


def test_settings_are_passed_to_queries(run, spark, target):
    run("query", "total_users", "--robot-app-ids", "example.app,other")
    assert_rows_equal(spark.read.parquet(str(target)), [(1,)])


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["Summarize"], "invalid choice"),
        (
            ["--clock", "2024-03-02 10:15", "--processing-time", "2024-03-02 11:00"],
            "later hour",
        ),
        (["range"], "needs --first-day"),
        (
            ["range", "--first-day", "2024-03-02", "--last-day", "2024-03-01"],
            "is before",
        ),
        (["summarize", "--requests", "no-such-folder"], "no request table"),
        (
            ["range", *SINGLE_DAY_ARGS, "--report-column", "users", "people"],
            "no column users",
        ),
        (["query", "nothing"], "needs one of"),
    ],
)
def test_invalid_arguments_report_error_and_write_nothing(
    run, target, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err
    assert not target.exists()

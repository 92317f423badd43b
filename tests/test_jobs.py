"""Tests for batch job output and idempotency."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from showtally import Sources
from showtally.jobs.daily import catch_up, upsert_report_days
from showtally.jobs.extract import extract_tables, refresh_days
from showtally.jobs.gift_pivot import pivot_gift_value
from showtally.jobs.history import store_snapshots
from showtally.jobs.ingest import RequestStore, ingest
from showtally.jobs.restatement import daily_run_counts, restate
from showtally.jobs.room_registry import RoomRegistry
from showtally.jobs.takeover import take_over
from showtally.jobs.warehouse import REPORT_TABLE, Warehouse
from showtally.metrics.hosts import get_first_shows
from showtally.operators.frames import literal_frame
from showtally.plans.columns import metrics_to_ddl
from showtally.sinks.parquet import VersionedTable
from showtally.sources.log_folder import LogFolder
from showtally.sources.schemas import DEVICES, OPERATIONAL_TABLES, SchemaMismatchError
from tests.comparison import assert_rows_equal
from tests.tables import LAUNCH_REQUEST, at, make_log_line, token, write_log_files
from tests.worked_example import EXPECTED_DAILY_VALUES, DAY, DAY_ID, TABLES


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def logs_of(spark, tmp_path_factory):
    return lambda *lines: LogFolder(
        spark, write_log_files(tmp_path_factory.mktemp("logs"), lines)
    )


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_range_upsert_preserves_other_days(sources_of, warehouse):
    previous_day = date(2024, 3, 1)
    next_day = date(2024, 3, 3)
    upsert_report_days(
        sources_of(**TABLES), warehouse, [previous_day, DAY], at("03-04")
    )
    upsert_report_days(sources_of(), warehouse, [DAY, next_day], at("03-05"))
    assert_rows_equal(
        warehouse.report.read().select(
            "processing_date", "update_time", "total_compere"
        ),
        [
            (previous_day, at("03-04"), 1),
            (DAY, at("03-05"), 0),
            (next_day, at("03-05"), 0),
        ],
    )


def test_catch_up_writes_only_unclosed_days_and_is_idempotent(
    sources_of, warehouse, tmp_path
):
    expected = [(DAY_ID, DAY, at("03-02 11:05"), *EXPECTED_DAILY_VALUES.values())]
    assert_rows_equal(
        catch_up(sources_of(**TABLES), warehouse, at("03-03 10:00")), expected
    )
    written_files = list_parquet_files(tmp_path)
    assert len(written_files) == 1
    changed_sources = sources_of(**TABLES | {"users": []})
    assert_rows_equal(catch_up(changed_sources, warehouse, at("03-03 11:00")), expected)
    assert list_parquet_files(tmp_path) == written_files


def test_snapshots_are_append_only(sources_of, warehouse):
    store_snapshots(
        sources_of(**TABLES | {"report_runs": TABLES["report_runs"][:2]}), warehouse
    )
    store_snapshots(sources_of(report_runs=TABLES["report_runs"]), warehouse)
    assert_rows_equal(
        warehouse.snapshots.read().select("run_id", "presenter"),
        [(1, 0), (2, 3), (3, 0)],
    )


def test_restatement_rewrites_only_changed_partitions(sources_of, warehouse, tmp_path):
    late_line = (
        "access.log-20240309.gz",
        make_log_line(at("03-02 12:00"), LAUNCH_REQUEST, token("late")),
    )
    on_time_line = (
        "access.log-20240309.gz",
        make_log_line(at("03-09 01:00"), LAUNCH_REQUEST, token("d1")),
    )
    sources = sources_of(
        access_log=[*TABLES["access_log"][1:], late_line, on_time_line]
    )
    counts_table = warehouse.identity_counts
    counts_table.upsert(daily_run_counts(sources))
    files_before = list_parquet_files(tmp_path)
    assert_rows_equal(restate(sources, counts_table), [(DAY, 2, 2, 1, 2)])
    files_after = list_parquet_files(tmp_path)
    assert {path.parent.name for path in files_before & files_after} == {
        "day=2024-03-09"
    }
    assert_rows_equal(counts_table.read(), [(DAY, 2, 2), (date(2024, 3, 9), 0, 1)])
    assert_rows_equal(restate(sources, counts_table), [])
    assert list_parquet_files(tmp_path) == files_after


def test_ingest_preserves_all_lines_and_is_idempotent(spark, logs_of, tmp_path):
    # Synthetic malformed lines: one empty and one with a truncated timestamp.
    malformed_lines = [("access.log", ""), ("access.log", "192.0.2.1 - - [02/Mar")]
    logs = logs_of(*TABLES["access_log"] * 2, *malformed_lines)
    store = RequestStore(spark, str(tmp_path))
    for _ in range(2):
        ingest(logs, store)
    assert_rows_equal(
        store.requests().groupBy("day").count(), [(date(2024, 3, 1), 2), (DAY, 16)]
    )
    assert_rows_equal(store.quarantine(), malformed_lines)
    assert (tmp_path / "kind=requests" / "day=2024-03-02").is_dir()


def test_ingest_handles_log_rotation_and_expired_archives(spark, logs_of, tmp_path):
    old_line, late_line, active_line, new_line = (
        make_log_line(at(time), LAUNCH_REQUEST, token(i))
        for i, time in enumerate(["03-01", "03-01", "03-05", "03-06"])
    )
    store = RequestStore(spark, str(tmp_path))
    expired = [("access.log-1.gz", old_line), ("access.log-1.gz", "")]
    retained = ("access.log-5.gz", late_line)
    ingest(
        logs_of(*expired, retained, ("access.log", active_line), ("access.log", "x")),
        store,
    )
    rotated = [
        ("access.log-6.gz", active_line),
        ("access.log-6.gz", "x"),
        ("access.log", new_line),
    ]
    ingest(logs_of(retained, *rotated), store)
    stored_df = store.requests().select(F.day("day"), "identity")
    assert_rows_equal(stored_df, [(1, "0"), (1, "1"), (5, "2"), (6, "3")])
    assert_rows_equal(store.quarantine(), [expired[1], rotated[1]])


def test_ingest_uses_one_task_per_log_file_without_sorting(
    spark, logs_of, tmp_path, set_option
):
    set_option("spark.sql.files.minPartitionNum", 1)
    file_names = ["access.log", "access.log-1.gz", "access.log-2.gz", "access.log-3.gz"]
    lines = [
        make_log_line(at(time), LAUNCH_REQUEST) for time in ("03-02", "03-01", "03-02")
    ]
    logs = logs_of(*((name, line) for name in file_names for line in lines))
    ingest(logs, RequestStore(spark, str(tmp_path)))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(2)
    )
    for execution in (executions.head(), executions.last()):
        assert "WriteFiles" in execution.physicalPlanDescription()
        assert "Sort" not in execution.physicalPlanDescription()
    task_ids = {
        part_file.name.split("-")[1] for part_file in tmp_path.glob("kind=*/*/*/part-*")
    }
    assert len(task_ids) == 3


@pytest.mark.parametrize("day_count", [3, 50])
def test_ingest_preserves_malformed_lines_with_out_of_order_days(
    spark, logs_of, tmp_path, day_count
):
    file_name = "access.log-1.gz"
    times = [at("01-01") + timedelta(days=offset) for offset in range(day_count)] * 2
    # Synthetic malformed input: each request is followed by an empty line and a line truncated after its timestamp.
    line_groups = [
        (make_log_line(time, LAUNCH_REQUEST), "", f"a -  [{time:%d/%b/%Y:%T}")
        for time in times
    ]
    store = RequestStore(spark, str(tmp_path))
    ingest(
        logs_of(*((file_name, line) for group in line_groups for line in group)), store
    )
    expected = [
        (time.date(), token_value) for time in times for token_value in ("-", None)
    ]
    assert_rows_equal(store.requests().select("day", "token"), expected)
    assert_rows_equal(store.quarantine(), [(file_name, "")] * len(times))


def test_failed_ingest_leaves_session_config_unchanged(spark, tmp_path, set_option):
    set_option("spark.sql.files.openCostInBytes", "1m")
    # Simulate a corrupt gzip archive.
    (tmp_path / "access.log-1.gz").write_text("not gzip")
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="access.log-1.gz"):
        ingest(
            LogFolder(spark, str(tmp_path)),
            RequestStore(spark, str(tmp_path / "store")),
        )
    assert spark.conf.getAll == original_conf


def test_refresh_overwrites_only_requested_days_even_if_source_is_empty(
    spark, sources_of, tmp_path
):
    def make_payment_sources(payer, *times):
        return sources_of(
            payment_history=[(payer, 1, time and at(time)) for time in times]
        )

    extract_dir = str(tmp_path)
    next_day = date(2024, 3, 3)
    with pytest.raises(FileNotFoundError):
        refresh_days(make_payment_sources("none"), extract_dir, DAY, DAY)
    extract_tables(
        make_payment_sources("old", None, "03-01", "03-02", "03-03", "03-04"),
        extract_dir,
    )
    sources = make_payment_sources(
        "new", None, "03-01 23:59:59.999999", "03-02", "03-02", "03-03", "03-04"
    )
    for _ in range(2):
        refresh_days(sources, extract_dir, DAY, next_day)
    refresh_days(make_payment_sources("none"), extract_dir, next_day, next_day)
    stored_df = Sources.extract(spark, extract_dir).payments.select(
        "uuid", F.day("complete_time")
    )
    assert_rows_equal(
        stored_df, [("old", None), ("old", 1), ("new", 2), ("new", 2), ("old", 4)]
    )


def test_take_over_preserves_existing_schema_and_values(spark, sources_of, tmp_path):
    other_metrics = [
        name for name in EXPECTED_DAILY_VALUES if name not in ("dau", "presenter")
    ]
    schema = f"note string, actives int, presenter int, id bigint, {metrics_to_ddl(other_metrics)}"
    schema += ", update_time timestamp_ntz, day date"
    row = ("checked", None, 99, DAY_ID, *[None] * len(other_metrics), "2024-03-03", DAY)
    path = f"{tmp_path}/{REPORT_TABLE}"
    literal_frame(spark, [row], schema).write.partitionBy("day").parquet(path)
    original_dtypes = spark.read.parquet(path).dtypes
    sources = sources_of(**TABLES)
    days = [date(2024, 3, 4)]
    column_mapping = {"processing_date": "day"}
    with pytest.raises(SchemaMismatchError, match="no column dau"):
        take_over(
            sources,
            Warehouse(spark, str(tmp_path), None, column_mapping),
            days,
            at("03-05"),
        )
    warehouse = Warehouse(
        spark, str(tmp_path), None, column_mapping | {"dau": "actives"}
    )
    for _ in range(2):
        take_over(sources, warehouse, days, at("03-05"))
    stored_df = spark.read.parquet(path)
    assert stored_df.dtypes == original_dtypes
    assert_rows_equal(
        stored_df.select("day", "note", "actives", "presenter", "qna", "update_time"),
        [
            (DAY, "checked", 1, 99, 1, at("03-03")),
            (days[0], None, 0, 0, 0, at("03-05")),
        ],
    )


def test_registry_avoids_rereading_finalized_shows(spark, sources_of, tmp_path):
    registry = RoomRegistry(VersionedTable(spark, str(tmp_path)), timedelta(days=1))
    shows = TABLES["live_histories"]
    expected = get_first_shows(sources_of(live_histories=shows).shows).collect()
    for day, cutoff in [(2, "03-01"), (4, "03-02"), (4, "03-04"), (2, "03-09")]:
        recent_sources = sources_of(
            live_histories=[show for show in shows if show[1] >= at(cutoff)]
        )
        assert_rows_equal(
            registry.rooms_through(recent_sources, date(2024, 3, day)), expected
        )


def test_extract_copies_rows_exactly_and_overwrites_previous_extract(
    spark, sources_of, tmp_path
):
    stale_row = (9, at("01-01 00:00"), None, None)
    current_rows = [
        (None, None, None, None),
        (1, at("03-02 23:59:59.999999"), None, ""),
    ]
    tables = TABLES | {"live_histories": current_rows * 2}
    extract_tables(sources_of(live_histories=[stale_row]), str(tmp_path))
    extract_tables(sources_of(**tables), str(tmp_path))
    extracted_sources = Sources.extract(spark, str(tmp_path))
    for table in OPERATIONAL_TABLES:
        assert_rows_equal(
            extracted_sources.read(table).select(*table.types), tables[table.name]
        )


def test_extract_validates_all_schemas_before_writing(sources_of, tmp_path):
    sources = sources_of(**TABLES)
    invalid_df = sources.read(DEVICES).select(F.col("did").cast("string"))
    with pytest.raises(
        SchemaMismatchError, match="did is string.*device_info is missing"
    ):
        extract_tables(sources.with_tables({DEVICES: invalid_df}), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_registry_merges_same_day_loads_and_skips_duplicate_loads(
    spark, sources_of, tmp_path
):
    registry = RoomRegistry(VersionedTable(spark, str(tmp_path)))
    evening_df = sources_of(
        live_histories=[(1, at("03-02 20:00"), None, "live")] * 2
    ).shows
    morning_df = sources_of(live_histories=[(1, at("03-02 08:00"), None, "live")]).shows
    loads = [("evening", evening_df), ("morning", morning_df), ("evening", evening_df)]
    assert [registry.merge(*load) for load in loads] == [True, True, False]
    assert_rows_equal(
        registry.read(), [(1, DAY, at("03-02 08:00"), at("03-02 20:00"), 3, 1)]
    )


def test_pivot_creates_column_per_case_sensitive_currency(sources_of):
    gifts = [
        ("a", 1, at("03-02"), currency, price)
        for currency, price in [("vcy", 1), ("VCY", 2)]
    ]
    (row,) = pivot_gift_value(sources_of(income_log=gifts).gifts).collect()
    assert row.asDict() == {"day": DAY, "amount_vcy": 1, "amount_hex_564359": 2}

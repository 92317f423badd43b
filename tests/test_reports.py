"""Test the report plans against a worked example."""

from datetime import date

import pytest

from showtally.plans.daily import build_daily_report
from showtally.plans.history import build_history_report
from showtally.plans.schedule import FutureProcessingTimeError, resolve_reporting_day
from tests.comparison import assert_rows_equal
from tests.tables import at
from tests.worked_example import (
    EXPECTED_DAILY_VALUES,
    DAY,
    DAY_ID,
    EXPECTED_HISTORY_ROWS,
    TABLES,
)


def test_daily_report(sources_of):
    (row,) = build_daily_report(sources_of(**TABLES), [DAY]).collect()
    assert row.asDict() == {
        "id": DAY_ID,
        "processing_date": DAY,
        **EXPECTED_DAILY_VALUES,
    }


def test_config_overrides_time_zone_robot_app_ids_and_endpoint(sources_of, set_option):
    set_option("spark.showtally.zone", "UTC")
    set_option("spark.showtally.robot_app_ids", "")
    set_option("spark.showtally.launch_endpoint", "GET /v1/")
    (row,) = build_daily_report(sources_of(**TABLES), [DAY]).collect()
    assert (row.id, row.user_registered, row.total_user, row.dau) == (
        DAY_ID + 8 * 3600,
        2,
        3,
        1,
    )


def test_history_report_starts_on_second_logged_day(sources_of):
    sources = sources_of(**TABLES)
    assert_rows_equal(build_history_report(sources), EXPECTED_HISTORY_ROWS)
    first_day_row = (date(2024, 3, 1), 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0)
    assert_rows_equal(
        build_history_report(sources, trim=False),
        [first_day_row, *EXPECTED_HISTORY_ROWS],
    )


def test_history_report_is_empty_with_one_logged_day(sources_of):
    sources = sources_of(**TABLES | {"access_log": TABLES["access_log"][1:]})
    assert_rows_equal(build_history_report(sources), [])


@pytest.mark.parametrize(
    ("processing_time", "day"),
    [
        (None, 2),
        ("03-02 00:00", 1),
        ("03-02 00:59", 1),
        ("03-02 01:00", 2),
        ("03-02 10:59", 2),
    ],
)
def test_first_hour_of_day_resolves_to_previous_day(processing_time, day):
    requested_time = processing_time and at(processing_time)
    assert resolve_reporting_day(at("03-02 10:15"), requested_time) == date(
        2024, 3, day
    )


def test_future_processing_time_raises():
    with pytest.raises(FutureProcessingTimeError):
        resolve_reporting_day(at("03-02 10:15"), at("03-02 11:00"))

"""Boundary-condition tests for the queries, using synthetic rows and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from showtally.catalog import all_queries
from showtally.functions.times import DAY, HOUR, MICROSECOND, SECOND
from tests.comparison import assert_rows_equal
from tests.tables import (
    LAUNCH_REQUEST,
    LOGIN_REQUEST,
    SIGN_UP_REQUEST,
    make_account_key,
    at,
    make_log_line,
    token,
    write_tables,
)
from tests.worked_example import DAY_ID, TABLES

MARCH_1, MARCH_2, MARCH_3, MARCH_4 = (date(2024, 3, day) for day in range(1, 5))


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def request(time, device, endpoint=LAUNCH_REQUEST, **fields):
    return "access.log", make_log_line(time, endpoint, token(device), **fields)


def test_session_continues_after_gap_of_exactly_30_minutes(result_of):
    first, second, third = (
        at("03-01 23:45") + offset * SECOND for offset in (0, 1800, 3601)
    )
    lines = [
        request(first, "d"),
        request(second, "d", LOGIN_REQUEST, address="b"),
        request(third, "d"),
    ]
    expected = [("d", first, second, 2, 1, 2), ("d", third, third, 1, 1, 1)]
    assert_rows_equal(result_of("request_sessions", access_log=lines), expected)


def test_burst_window_excludes_failure_exactly_10_minutes_old(result_of):
    def make_failed_logins(address, offsets):
        times = (at("03-01 23:55") + offset * SECOND for offset in offsets)
        return [
            request(time, "d", LOGIN_REQUEST, status="401", address=address)
            for time in times
        ]

    lines = make_failed_logins("in", [0] + [599] * 9) + make_failed_logins(
        "out", [0] + [600] * 9
    )
    expected = [("in", at("03-02 00:04:59"), 10, 10, 1)]
    assert_rows_equal(result_of("login_failure_bursts", access_log=lines), expected)


def test_onboarding_funnel_includes_deadline_and_equal_timestamps(result_of):
    start = at("03-01 10:00")
    step_times = {
        "at_once": (start, start),
        "just_in_time": (start + DAY, start + DAY),
        "late_login": (start, start + DAY + SECOND),
        "early_login": (start + 4 * SECOND, start + 3 * SECOND),
        "late_sign_up": (start + DAY + SECOND, start + DAY + SECOND),
        "early_sign_up": (start - SECOND, start),
    }
    lines = [
        request(time, device, endpoint)
        for device, times in step_times.items()
        for time, endpoint in zip(
            (start, *times), (LAUNCH_REQUEST, SIGN_UP_REQUEST, LOGIN_REQUEST)
        )
    ]
    assert_rows_equal(
        result_of("onboarding_funnel", access_log=lines), [(MARCH_1, 6, 4, 2, 21601.0)]
    )


def test_spend_funnel_excludes_window_end_and_interpolates_median(result_of):
    created_at, week = at("03-02"), 168 * HOUR
    payment_delays = [0 * HOUR, HOUR, 4 * HOUR, week - MICROSECOND, week, -MICROSECOND]
    gift_delays = [0 * HOUR, HOUR - MICROSECOND, week, week - MICROSECOND, week, HOUR]
    result = result_of(
        "spend_funnel",
        users=[(make_account_key(n), DAY_ID, None) for n in range(6)],
        payment_history=[
            (make_account_key(n), 1, created_at + delay)
            for n, delay in enumerate(payment_delays)
        ]
        + [(make_account_key(4), 0, created_at)],
        income_log=[
            (make_account_key(n), 1, created_at + delay, "vcy", 0)
            for n, delay in enumerate(gift_delays)
        ],
    )
    assert_rows_equal(result, [(MARCH_2, 6, 4, 2, 2.5)])


def test_as_of_join_matches_recharge_with_equal_timestamp(result_of):
    noon = at("03-02 12:00")
    before_noon = at("03-02 11:59:59.999999")
    payments = [
        ("a", 5, at("03-01")),
        ("a", 7, noon),
        ("a", 3, noon),
        ("a", 0, before_noon),
    ]
    prices = [(at("02-29"), 1), (before_noon, 2), (noon, 4), (noon, 8)]
    gifts = [("a", 1, time, "vcy", price) for time, price in prices]
    result = result_of("gift_last_recharge", payment_history=payments, income_log=gifts)
    assert_rows_equal(
        result.drop("uuid", "compere_id", "send_time"),
        [
            (1, None, None, None),
            (2, at("03-01"), 5, 2),
            (4, noon, 10, 12),
            (8, noon, 10, 12),
        ],
    )


def test_show_ending_at_midnight_adds_no_airtime_to_next_day(result_of):
    shows = [
        (1, at("03-01 22:00"), at("03-01 23:00"), "live"),
        (1, at("03-01 23:00"), at("03-02"), "live"),
        (2, at("03-01 22:00"), at("03-01 22:59:59.999999"), "live"),
        (2, at("03-01 23:00"), at("03-02 00:00:00.000001"), "live"),
        (3, at("03-01 22:00"), at("03-01 22:00"), "live"),
    ]
    expected = [
        (1, MARCH_1, 7_200_000_000, 1),
        (2, MARCH_1, 7_199_999_999, 2),
        (2, MARCH_2, 1, 1),
    ]
    assert_rows_equal(result_of("host_airtime_daily", live_histories=shows), expected)


def test_multi_day_show_counts_full_days_despite_overlapping_shows(result_of):
    shows = [
        (1, at("03-01 23:00"), at("03-04 02:00"), "live"),
        (1, at("03-02 10:00"), at("03-02 11:00"), "live"),
        (1, at("03-04 03:00"), at("03-04 04:00"), "live"),
        (2, at("03-01"), at("03-01") + 3000 * DAY, "live"),
    ]
    daily_hours = [
        (1, MARCH_1, 1, 1),
        (1, MARCH_2, 24, 1),
        (1, MARCH_3, 24, 1),
        (1, MARCH_4, 3, 2),
    ]
    daily_hours += [(2, MARCH_1 + offset * DAY, 24, 1) for offset in range(3000)]
    expected = [
        (room, day, n * HOUR // MICROSECOND, intervals)
        for room, day, n, intervals in daily_hours
    ]
    assert_rows_equal(result_of("host_airtime_daily", live_histories=shows), expected)


def test_multi_month_show_counts_once_per_hour(result_of):
    hours = [at("03-01") + offset * HOUR for offset in range(2500)]
    shows = [(1, hours[0], hours[-1] + HOUR, "live")]
    result = result_of("concurrent_shows_hourly", live_histories=shows)
    assert_rows_equal(result, [(hour, 1, 1, hour) for hour in hours])


def test_back_to_back_shows_are_not_concurrent(result_of):
    shows = [
        (1, at("03-01 10:10"), at("03-01 10:30"), "live"),
        (2, at("03-01 10:30"), at("03-01 11:20:00.000001"), "live"),
        (3, at("03-01 11:20"), at("03-01 12:00"), "live"),
    ]
    expected = [
        (at("03-01 10"), 2, 1, at("03-01 10:10")),
        (at("03-01 11"), 2, 2, shows[2][1]),
    ]
    assert_rows_equal(
        result_of("concurrent_shows_hourly", live_histories=shows), expected
    )


def test_tied_payers_share_lower_rfm_score(result_of):
    payments = [
        ("a", 10, at("03-01")),
        ("b", 10, at("03-01 23:59")),
        ("c", 20, at("03-02")),
    ]
    payments += [("d", 10, at("03-03"))] * 2 + [
        ("e", 50, at("03-03")),
        ("f", 0, at("03-09")),
    ]
    expected = [
        ("a", 2, 1, 10, 1, 1, 1),
        ("b", 2, 1, 10, 1, 1, 1),
        ("c", 1, 1, 20, 3, 1, 3),
    ]
    expected += [("d", 0, 2, 20, 4, 5, 3), ("e", 0, 1, 50, 4, 1, 5)]
    assert_rows_equal(result_of("payer_rfm_scores", payment_history=payments), expected)


@pytest.mark.parametrize(("last", "is_anomaly"), [("16", False), ("16.01", True)])
def test_anomaly_requires_more_than_five_deviations_from_median(
    result_of, last, is_anomaly
):
    amounts = enumerate([10, 12] * 7 + [Decimal(last)])
    payments = [("a", amount, at("03-01") + offset * DAY) for offset, amount in amounts]
    expected = (
        "recharged_amount",
        date(2024, 3, 15),
        Decimal(last),
        11.0,
        1.0,
        is_anomaly,
    )
    assert_rows_equal(result_of("kpi_anomalies", payment_history=payments), [expected])


def test_periods_split_at_midnight_and_count_distinct_payers(result_of):
    times = ["02-29 23:59:59.999999", "03-01", "03-03 23:59:59.999999", "03-04"]
    payments = [("a", 2**i, at(time)) for i, time in enumerate(times)]
    result = result_of("period_report", payment_history=payments)
    expected = [("week", date(2024, 2, 26), 1, 7), ("week", MARCH_4, 1, 8)]
    expected += [("month", date(2024, 2, 1), 1, 1), ("month", MARCH_1, 1, 14)]
    expected += [("all", date(2024, 2, 29), 1, 15)]
    assert_rows_equal(
        result.select("grain", "period_start", "payers", "recharged_amount"), expected
    )


def test_report_paths_diverge_at_4pm(result_of):
    result = result_of("report_path_reconciliation", **TABLES).filter(
        f"day = '{MARCH_2}'"
    )
    expected = [
        ("new_compere", 3, 2, -1),
        ("total_compere", 3, 3, 0),
        ("user_logined", 2, 3, 1),
    ]
    expected += [("user_registered", 4, 1, -3), ("user_recharged", 2, 1, -1)]
    assert_rows_equal(result.drop("day"), [*expected, ("recharged_amount", 30, 40, 10)])


def test_top_one_percent_size_rounds_up_at_101_members(result_of):
    gifts = [(str(i), min(i, 99), at("03-04"), "vcy", 1) for i in range(101)]
    gifts.append(("free", 500, at("03-04"), "vcy", 0))
    assert_rows_equal(
        result_of("gift_concentration", income_log=gifts).drop("week_start"),
        [("sender", 101, 101, 2 / 101, 0.0), ("host", 100, 101, 2 / 101, 99 / 10100)],
    )


def test_duplicate_device_rows_do_not_double_count_revenue(result_of):
    result = result_of(
        "revenue_cube",
        payment_history=[
            (make_account_key(1), 5, at("02-29 23:59:59.999999")),
            ("b", None, at("03-01")),
        ],
        users=[(make_account_key(1), 0, 7)],
        device=[(7, '{"os":"ios","channel":"ads"}'), (7, '{"os":"Tizen"}')],
    )
    assert result.count() == 15
    totals_df = result.filter(
        "channel IS NULL AND (month_start IS NULL) = (os IS NULL)"
    ).drop("channel")
    monthly_rows = [(date(2024, 2, 1), "Tizen", 1, 1, 5), (MARCH_1, "unknown", 1, 1, 0)]
    assert_rows_equal(totals_df, [*monthly_rows, (None, None, 2, 2, 5)])


def test_room_audience_counts_distinct_devices(result_of):
    actions = [("a", "7/enter"), ("a", "7/chat?x"), ("a", "7/chat"), ("b", "7/gifts")]
    actions += [("c", "7/entered"), ("c", "7x/enter"), ("", "7/enter")]
    lines = [
        request(at("03-03"), d, f"POST /v1/rooms/{path} HTTP/1.1")
        for d, path in actions
    ]
    lines.append(
        request(at("03-03"), "c", "POST /v1/rooms/7/enter HTTP/1.1", status="500")
    )
    gifts = [("b", 7, at("03-03"), "vcy", 5), ("b", 8, at("03-03"), "vcy", 1)]
    assert_rows_equal(
        result_of("room_audience_daily", access_log=lines, income_log=gifts),
        [(MARCH_3, 7, 2, 1, 1, 5, 2.5), (MARCH_3, 8, 0, 0, 0, 1, None)],
    )

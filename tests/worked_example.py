"""A few days of synthetic test data, with hand-calculated expected reports."""

from datetime import date
from decimal import Decimal

from tests.tables import (
    LAUNCH_REQUEST,
    LOGIN_REQUEST,
    SIGN_UP_REQUEST,
    make_account_key,
    at,
    make_log_line,
    token,
)

DAY = date(2024, 3, 2)
DAY_ID = 1709308800
_DOTTED_TOKEN = f"{make_account_key('')}.d1.x"

TABLES = {
    "live_histories": [
        (1, at("03-01 10:00"), at("03-01 11:00"), "live"),
        (
            1,
            at("03-02 10:00"),
            at("03-02 12:00"),
            "live",
        ),  # matches two games, counted once
        (
            1,
            at("03-02 10:00"),
            None,
            "paid",
        ),  # interactive: same room and start time as the row above
        (
            2,
            at("03-02 23:30"),
            at("03-03 00:30"),
            "paid",
        ),  # its game is on the next day
        (
            3,
            at("03-02 09:00"),
            at("03-02 10:00"),
            "replay",
        ),  # its game ends after the show ends
        (None, at("03-02 08:00"), at("03-02 09:00"), "live"),
        (2, at("03-04 10:00"), None, "live"),
    ],
    "game_bonus_stats": [
        (1, 1, at("03-02 10:00"), at("03-02 10:10")),
        (1, 2, at("03-02 11:00"), at("03-02 11:10")),
        (2, None, at("03-03 00:00"), at("03-03 00:30")),
        (3, 1, at("03-02 09:50"), at("03-02 10:01")),
        (2, 3, at("03-04 10:05"), at("03-04 10:10")),
    ],
    "income_log": [
        ("a", 1, at("03-02 10:05"), "vcy", Decimal("10")),
        ("a", 2, at("03-02 23:40"), "vcy", Decimal("5.5")),
        ("b", 1, at("03-02 10:06"), "vfc", Decimal("2")),
        ("c", 1, at("03-02 10:07"), "vfc", None),
        ("a", 2, at("03-03 00:10"), "vcy", Decimal("1")),
    ],
    "payment_history": [
        ("a", Decimal("30"), at("03-01 16:00:00")),
        ("a", Decimal("10"), at("03-02 15:59:59")),
        ("b", Decimal("20"), at("03-02 16:00:00")),
    ],
    "users": [
        (make_account_key(1), DAY_ID - 1, 1),
        (make_account_key(2), DAY_ID, 2),
        (make_account_key(3), DAY_ID + 1, None),
        (make_account_key(4), DAY_ID + 2, 4),
        (make_account_key(5), DAY_ID + 86399, 3),
        (make_account_key(6), DAY_ID + 86400, 1),
    ],
    "device": [
        (1, '{"app_id":"example.app"}'),
        (2, '{"app_id":"example.robot.ios"}'),
        (3, "{}"),
        (4, '{"app_id":null}'),
    ],
    "access_log": [
        (
            "access.log-20240302.gz",
            make_log_line(at("03-01 23:59:59"), LOGIN_REQUEST, _DOTTED_TOKEN),
        ),
        (
            "access.log-20240302.gz",
            make_log_line(at("03-02 00:00"), LOGIN_REQUEST, _DOTTED_TOKEN),
        ),
        (
            "access.log-20240302.gz",
            make_log_line(at("03-02 01:00"), LOGIN_REQUEST, token("d1")),
        ),
        ("access.log-20240302.gz", make_log_line(at("03-02 02:00"), LOGIN_REQUEST)),
        (
            "access.log",
            make_log_line(at("03-02 03:00"), LOGIN_REQUEST, token("d2"), status="401"),
        ),
        ("access.log", make_log_line(at("03-02 04:00"), LAUNCH_REQUEST, token("d2"))),
        ("access.log", make_log_line(at("03-02 05:00"), LAUNCH_REQUEST)),
        ("access.log", make_log_line(at("03-02 06:00"), SIGN_UP_REQUEST)),
        (
            "access.log",
            make_log_line(
                at("03-02 07:00"), LOGIN_REQUEST.replace("POST", "GET"), token("d3")
            ),
        ),
    ],
    "report_runs": [
        (1, at("03-02 00:05"), None, None),
        (
            2,
            at("03-02 11:05"),
            None,
            None,
        ),  # the last run on that day; the day is never finalized
        (3, at("03-03 09:05"), None, None),
    ],
}

EXPECTED_DAILY_VALUES = {
    "new_compere": 3,  # rooms 2 and 3, and the null room ID
    "active_compere": 3,
    "total_compere": 3,
    "normal_show": 2,
    "paid_show": 2,
    "interactive_show": 3,
    "cheating_dice": 2,
    "qna": 1,
    "recipient": 2,
    "presenter": 3,
    "vcy_received": Decimal("15.5"),
    "vfc_received": 2,
    "user_registered": 4,
    "user_logined": 2,  # d1 and the empty identity
    "user_recharged": 2,
    "recharged_amount": 30,
    "total_user": 2,
    "dau": 1,
}

EXPECTED_HISTORY_ROWS = [
    (date(2024, 3, 2), 2, 3, 3, 2, 3, Decimal("15.5"), 2, 1, 3, 1, 40),
    (date(2024, 3, 3), 0, 0, 0, 1, 1, 1, 0, 0, 0, 1, 20),
    (date(2024, 3, 4), 0, 1, 3, 0, 0, 0, 0, 0, 0, 0, 0),
]

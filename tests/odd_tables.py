"""Generate random tables with ties, nulls, duplicates, hot keys and reversed intervals.

All data is synthetic, including the tokens and the deliberately malformed log lines and JSON.
Timestamps lie on a coarse grid, plus or minus the smallest step, so they often hit boundaries.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from showtally.functions.times import DAY, EPOCH, HOUR, MICROSECOND, MINUTE, SECOND
from tests.tables import (
    LAUNCH_REQUEST,
    LOGIN_REQUEST,
    SIGN_UP_REQUEST,
    make_account_key,
    at,
    make_log_line,
)

_DAYS = [
    "01-31",
    "02-01",
    "02-08",
    "02-29",
    "03-01",
    "03-02",
    "03-03",
    "03-10",
    "03-17",
    "03-18",
]
_MISSING_ARCHIVES = {"20240201", "20240311"}
_DEVICE_INFO = [
    '{"app_id":"example.app","os":"ios","channel":"store"}',
    '{"app_id":"example.app","os":"android","channel":"\\u6821"}',
    '{"app_id":"example.app","os":"Android"}',
    '{"app_id":"example\\u002erobot.ios","os":"ios"}',
    '{"app_id":"Example.Robot.iOS"}',
    '{"sdk":{"app_id":"example.app"},"channel":"ads"}',
    '{"app_id":""}',
    '{"app_id":17}',
    '{"app_id":null}',
    '{"app_id":"example.app","os":"i',
    '{"app_id":"example.app"} x',
    '[{"app_id":"example.app"}]',
    "",
]
_REQUESTS = [
    *[LAUNCH_REQUEST, LOGIN_REQUEST] * 5,
    *[SIGN_UP_REQUEST] * 3,
    "POST /v1/passport/login_sms?to=1 HTTP/1.1",
    "POST /v1/passport/Login HTTP/1.1",
    "POST /v22/passport/login?x=/7 HTTP/1.1",
    "GET /v1/rooms/12/34/wallet/5x/6 HTTP/1.1",
    *(
        f"POST /v1/rooms/1/{action} HTTP/1.1"
        for action in ("enter", "chat?to=2", "gifts")
    ),
    "POST /v1/wallet/orders HTTP/1.1",
    "GET /help?q=POST /v1/passport/login HTTP/1.1",
    "GET  HTTP/1.1",
    "",
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def random_time(step: timedelta = MICROSECOND) -> datetime:
        hours = choice([0, 0, 0.5, 1, 1.5, 2, 2.5, 3, 16, 23.5])
        return at(choice(_DAYS)) + hours * HOUR + choice([0, 0, 0, 1, -1]) * step

    def random_interval(minutes: list[int]) -> tuple[datetime, datetime]:
        start = random_time() + choice([0, 0, 10, 20]) * MINUTE
        return (
            start,
            start + choice(minutes) * MINUTE + choice([0, 0, 1, -1]) * MICROSECOND,
        )

    def random_skewed_id(upper_bound: int) -> int:
        return 1 if rng.random() < 0.4 else rng.randrange(-1, upper_bound)

    def random_account_key() -> str:
        return choice(
            [make_account_key(random_skewed_id(45))] * 15
            + ["", make_account_key(1).upper()]
        )

    def random_amount() -> Decimal:
        return Decimal(
            choice(["0", "-5", "0.01", "1", "1", "6.50", "6.50", "98", "12345.67"])
        )

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        with_nulls = [
            tuple(None if rng.random() < 0.05 else v for v in row) for row in rows
        ]
        return with_nulls + rng.choices(with_nulls, k=len(rows) // 8)

    def random_token() -> str:
        user_id = random_skewed_id(45)
        account_key = make_account_key(user_id)
        device_id = choice([user_id] * 12 + [user_id + 1, f"0{user_id}", "é"])
        edge_cases = [
            "-",
            "",
            "NA",
            f"{account_key}.",
            f"{account_key}xyz",
            f"{account_key}x-",
            "访" * 12 + "-7",
            "a b",
        ]
        return choice(
            [f"{account_key}-{device_id}", f"{account_key}.{device_id}.{choice('xy')}"]
            * 3
            + [choice(edge_cases)]
        )

    def choose_log_file(timestamp: datetime) -> str:
        date_suffix = f"{timestamp + 21 * HOUR + choice([0] * 8 + [1, 3]) * DAY:%Y%m%d}"
        if date_suffix > "20240318":
            return "access.log"
        file_name = f"access.log-{date_suffix}" + (
            "" if date_suffix in _MISSING_ARCHIVES else ".gz"
        )
        return choice(
            [file_name] * 20 + ["error.log", f"access.log-{date_suffix} [copy]+%41"]
        )

    def make_log_row(timestamp: datetime, request: str, status: str) -> tuple[str, str]:
        address = choice(["192.0.2.1", "192.0.2.1", "192.0.2.2", "2001:db8::1", ""])
        line = make_log_line(timestamp, request, random_token(), status, address)
        malformed_lines = [
            line[: rng.randrange(len(line))],
            line + " 0.6 cache=miss",
            line.replace(
                " 57 ", choice([" - ", " 1234567890123 ", f" {'9' * 19} ", " +5 "])
            ),
            line.replace(
                f"[{timestamp:%d/%b}", choice(["[30/Feb", "[01/MAR", "[1/Mar"])
            ),
            "",
        ]
        return choose_log_file(timestamp), choice(
            [line] * 6 + [choice(malformed_lines)]
        )

    statuses = ["200"] * 8 + ["401", "500", "2000", "4xx"]
    log_rows = [
        make_log_row(random_time(SECOND), choice(_REQUESTS), choice(statuses))
        for _ in range(700)
    ]
    log_rows += [
        make_log_row(
            at("03-01 23:50") + choice([0, 1, 300, 599, 600, 601, 900]) * SECOND,
            LOGIN_REQUEST,
            "403",
        )
        for _ in range(60)
    ]
    shows = [
        (
            random_skewed_id(12),
            *random_interval([0, 10, 30, 30, 60, 90, 1440, 3000, -10, -60]),
            show_type,
        )
        for show_type in rng.choices(
            ["live", "live", "paid", "LIVE", "paid ", ""], k=200
        )
    ]
    games = [
        (
            random_skewed_id(13),
            choice([1, 2, 3]),
            *random_interval([0, 10, 10, 20, 30, 120, 2000, -10, -90, -1500]),
        )
        for _ in range(300)
    ]
    currencies = ["vcy"] * 6 + ["vfc"] * 3 + ["VCY", "vfc ", "", "day", "a.b`"]
    gifts = [
        (
            random_account_key(),
            random_skewed_id(13),
            random_time() + choice([0, 0, 30, 60]) * SECOND,
            choice(currencies),
            random_amount(),
        )
        for _ in range(900)
    ]
    users = [
        (
            make_account_key(user_id),
            choice(
                [(random_time(SECOND) - 8 * HOUR - EPOCH) // SECOND] * 10 + [None, 0]
            ),
            choice([user_id] * 4 + [3, 99, None]),
        )
        for user_id in range(40)
    ]
    run_times = [random_time() for _ in range(60)]
    runs = [
        (
            run_id,
            run_time,
            choice(
                [None] * 5 + [run_time + 29 * MINUTE, run_time + HOUR, run_time - DAY]
            ),
            choice([None] * 12 + ["s", "summarize", "S", ""]),
        )
        for run_id, run_time in enumerate(run_times + run_times[:5])
    ]
    return {
        "access_log": log_rows + rng.choices(log_rows, k=60),
        "live_histories": add_nulls_and_duplicates(shows),
        "game_bonus_stats": add_nulls_and_duplicates(games),
        "income_log": add_nulls_and_duplicates(gifts),
        "payment_history": add_nulls_and_duplicates(
            [(random_account_key(), random_amount(), random_time()) for _ in range(250)]
        ),
        "users": users,
        "device": add_nulls_and_duplicates(
            [(rng.randrange(-1, 45), choice(_DEVICE_INFO)) for _ in range(70)]
        ),
        "report_runs": runs,
    }

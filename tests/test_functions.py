"""Tests for column expressions. Log lines, tokens and JSON are synthetic and often deliberately malformed."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from showtally import Settings
from showtally.functions import log_fields, times, tokens
from showtally.functions.devices import parse_device_attributes
from showtally.functions.log_fields import LOG_FIELDS
from showtally.operators.frames import literal_frame
from showtally.sources.access_log import parse_lines
from showtally.sources.log_faults import (
    parse_error_aggregates,
    parse_lines_with_actions,
)
from tests.tables import LOGIN_REQUEST, SIGN_UP_REQUEST, at, make_log_line

ACCOUNT_KEY = "a" * 36


@pytest.fixture
def check(spark):
    def assert_expression_results(
        expression, cases: dict, data_type: str = "string"
    ) -> None:
        input_df = literal_frame(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        actual = [row[0] for row in input_df.select(expression("value")).collect()]
        assert dict(zip(cases, actual)) == cases

    return assert_expression_results


def test_fields_split_at_single_spaces_outside_quotes(check):
    cases = {
        'a "b c" d': ["a", "b c", "d"],
        " a  b ": ["", "a", "", "b", ""],
        'a "" "cut off': ["a", "", "cut off"],
        'a"b "c\\" d': ['a"b', "c\\", "d"],
        '"': [""],
        "": [""],
    }
    check(log_fields.split_fields, cases)


def test_fast_path_parser_matches_general_parser(spark):
    standard_line = 'a b c d e "f f" g h "i" "j j" "k"'
    mutated_lines = {
        standard_line[:position] + text + standard_line[position + num_removed :]
        for position in range(len(standard_line) + 1)
        for num_removed in (0, 1, 2, len(standard_line))
        for text in ("", " ", '"', "x", '" ', ' "')
    }
    parsed_df = parse_lines(
        spark.createDataFrame([(line,) for line in mutated_lines], "line string")
    )
    reference_cols = (
        log_fields.field(log_fields.split_fields("line"), name) for name in LOG_FIELDS
    )
    assert (
        parsed_df.select(*LOG_FIELDS).collect()
        == parsed_df.select(*reference_cols).collect()
    )


def test_request_time_parses_only_valid_timestamps_in_exact_format(check):
    cases = {
        "[29/Feb/2024:23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "[10/Mar/2024:02:30:00": datetime(2024, 3, 10, 2, 30),
        "[31/Dec/1969:00:00:00": datetime(1969, 12, 31),
        "[29/Feb/2023:00:00:00": None,
        "[01/MAR/2024:00:00:00": None,
        "[1/Mar/2024:00:00:00": None,
        "[01/Mar/2024:24:00:00": None,
        "[01/Mar/2024:00:00:60": None,
        "[01/Mar/0000:00:00:00": None,
        "[01/Mar/2024:00:00:00]": None,
        "01/Mar/2024:00:00:00": None,
    }
    check(log_fields.request_time, cases)


@pytest.mark.parametrize(
    ("line", "faults"),
    [
        ("", (0, 0)),
        ("no time here", (0, 0)),
        ("a b c [30/Feb/2024:00:00:00", (1, 0)),
        (make_log_line(at("03-01"), LOGIN_REQUEST, "x" * 37), (0, 0)),
        (make_log_line(at("03-01"), LOGIN_REQUEST, "x" * 38), (0, 1)),
        (make_log_line(at("03-01"), LOGIN_REQUEST, ""), (0, 1)),
        (make_log_line(at("03-01"), LOGIN_REQUEST, "", status="401"), (0, 0)),
        (make_log_line(at("03-01"), SIGN_UP_REQUEST, ""), (0, 0)),
    ],
)
def test_strict_mode_counts_invalid_timestamps_and_tokens(spark, line, faults):
    parsed_df = parse_lines_with_actions(
        literal_frame(spark, [(line,)], "line string"), Settings()
    )
    assert tuple(parsed_df.agg(*parse_error_aggregates().values()).first()) == faults


def test_endpoint_strips_query_string_and_normalizes_ids(check):
    cases = {
        "GET /v1/rooms/12/34?page=/5 HTTP/1.1": "GET /v1/rooms/:id/:id",
        "GET /v1/12a/٣ HTTP/1.1": "GET /v1/12a/٣",
        "7 ?x HTTP/1.1": "7 ",
        "GET /a b HTTP/1.1": "other",
        "GET  HTTP/1.1": "other",
        None: "other",
    }
    check(log_fields.endpoint, cases)


def test_parses_token_format_and_identity(check):
    cases = {
        "-": ("short", ""),
        f"{ACCOUNT_KEY}-": ("short", ""),
        f"{ACCOUNT_KEY}-x": ("hyphenated", "x"),
        f"{ACCOUNT_KEY}-u-d1": ("hyphenated", "d1"),
        "访" * 12 + "-7": ("hyphenated", "7"),
        f"{ACCOUNT_KEY}.d1.sig": ("dotted", "d1"),
        f"{ACCOUNT_KEY}-u.d-1": ("dotted", "d-1"),
        f"{ACCOUNT_KEY}x.": ("dotted", ""),
        f"{ACCOUNT_KEY}..x": ("dotted", ""),
        f".{ACCOUNT_KEY}x": ("dotted", f"{ACCOUNT_KEY}x"),
        f"{ACCOUNT_KEY}xy": ("unparsed", None),
        None: (None, None),
    }
    check(
        lambda value: F.struct(
            tokens.token_format(value), tokens.token_identity(value)
        ),
        cases,
    )


def test_app_id_is_parsed_only_from_valid_json_object(check):
    cases = {
        ' {"app_id": "a\\u002eb"} ': "a.b",
        '{"sdk": {"app_id": "x"}, "app_id": 7}': "7",
        '{"app_id": ""}': "",
        '{"app_id": null}': None,
        '{"APP_ID": "a"}': None,
        '{"app_id": "a", "os": ': None,
        '{"app_id": "a", "x": [1': None,
        '{"app_id": "a"} junk': None,
        '{"app_id": "a"}]': None,
        '{"app_id": "a"}, {}': None,
        "{'app_id': 'a'}": None,
        '[{"app_id": "a"}]': None,
        "": None,
        None: None,
    }
    check(lambda value: parse_device_attributes(value)["app_id"], cases)


def test_epoch_conversions_use_business_time_zone(check):
    cases = {1709308799: at("03-01 23:59:59"), 0: datetime(1970, 1, 1, 8), 2**62: None}
    check(lambda value: times.from_epoch(value, "+08:00"), cases, "bigint")
    check(
        lambda value: times.day_key(value, "+08:00"),
        {date(2024, 3, 2): 1709308800},
        "date",
    )
    dst_cases = {date(2024, 7, 1): 1719784800}
    check(lambda value: times.day_key(value, "Europe/Berlin"), dst_cases, "date")


def test_timestamp_arithmetic_ignores_session_time_zone_dst(check):
    dst_gap_time = "2024-03-10 02:45:00.000001"
    check(times.hour_start, {dst_gap_time: at("03-10 02:00")}, "timestamp_ntz")
    start = times.timestamp_lit(date(2024, 3, 10))
    cases = {dst_gap_time: Decimal("9900.000001"), "2024-03-11": Decimal(86400)}
    check(lambda value: times.seconds_between(start, value), cases, "timestamp_ntz")

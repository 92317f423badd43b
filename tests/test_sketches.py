"""Compare sketch estimates with exact counts on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from showtally import Sources
from showtally.analytics.audience.activity import query_rolling_active_users
from showtally.functions.times import DAY
from showtally.operators.frames import union_by_name
from showtally.sketches import active_users
from showtally.sketches.clients import find_heavy_hitters, query_approx_heavy_clients
from showtally.sketches.spending import QUANTILES, query_approx_spend_quantiles
from tests.comparison import assert_rows_equal
from tests.odd_tables import make_edge_case_tables
from tests.tables import at, write_tables

MONDAY = date(2024, 1, 1)
ACTIVE_IDS_BY_DAY = {
    MONDAY: range(0, 90_000),
    MONDAY + DAY: range(50_000, 150_000),
    MONDAY + 7 * DAY: range(100_000, 220_000),
    MONDAY + 42 * DAY: range(3),
}


@pytest.fixture
def launches(spark):
    return union_by_name(
        *(
            spark.range(ids.start, ids.stop).select(
                F.col("id").cast("string").alias("identity"), F.lit(day).alias("day")
            )
            for day, ids in ACTIVE_IDS_BY_DAY.items()
        )
    )


def get_active_ids_between(first_day: date, last_day: date) -> set[int]:
    return set().union(
        *(ids for day, ids in ACTIVE_IDS_BY_DAY.items() if first_day <= day <= last_day)
    )


def test_active_user_estimates_are_within_three_percent(launches):
    rows = active_users.estimate_active_users(
        active_users.daily_sketches(launches)
    ).collect()
    assert len(rows) == 43
    for day, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 30, 999), strict=True):
            exact = len(get_active_ids_between(day - (window_days - 1) * DAY, day))
            assert abs(estimate - exact) <= 0.03 * exact


def test_week_overlaps_are_within_three_percent_of_union(launches):
    rows = sorted(
        active_users.estimate_week_overlaps(
            active_users.build_weekly_sketches(launches)
        ).collect()
    )
    weeks = [day for day in ACTIVE_IDS_BY_DAY if day.weekday() == 0]
    assert [row[:2] for row in rows] == list(combinations(weeks, 2))
    for first_week, later_week, union_estimate, intersection_estimate in rows:
        first_ids, later_ids = (
            get_active_ids_between(week, week + 6 * DAY)
            for week in (first_week, later_week)
        )
        assert abs(union_estimate - len(first_ids | later_ids)) <= 0.03 * len(
            first_ids | later_ids
        )
        assert abs(intersection_estimate - len(first_ids & later_ids)) <= 0.03 * len(
            first_ids | later_ids
        )


def test_estimates_are_exact_at_low_cardinality(spark, odd_dir):
    exact = query_rolling_active_users(spark, odd_dir).drop("stickiness").collect()
    assert_rows_equal(
        active_users.query_approx_active_users(spark, odd_dir).drop("ever_active"),
        exact,
    )
    ids_by_week = defaultdict(set)
    for row in Sources.parquet(spark, odd_dir).launches.collect():
        ids_by_week[row.day - row.day.weekday() * DAY].add(row.identity)
    assert_rows_equal(
        active_users.query_approx_returning_users(spark, odd_dir),
        [
            (
                a,
                b,
                len(ids_by_week[a] | ids_by_week[b]),
                len(ids_by_week[a] & ids_by_week[b]),
            )
            for a, b in combinations(sorted(ids_by_week), 2)
        ],
    )


def test_quantiles_are_input_values_within_rank_error_bound(spark, tmp_path):
    rng = Random(2)
    tables = make_edge_case_tables(seed=2)
    tables["payment_history"] += [
        *(
            ("a", Decimal(rng.randrange(-999, 10**7)) / 100, at("05-01"))
            for _ in range(60_000)
        ),
        ("a", Decimal("9999999999999999.99"), at("05-02")),
    ]
    groups = defaultdict(list)
    records = [
        (gift_type, time, price)
        for _, _, time, gift_type, price in tables["income_log"]
    ]
    records += [
        ("payment", time, amount) for _, amount, time in tables["payment_history"]
    ]
    for series, time, value in records:
        if series in ("vcy", "vfc", "payment") and time and value is not None:
            groups[series, time.date()].append(value)
    rows = query_approx_spend_quantiles(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert {row[:2]: row.value_count for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        sorted_values = sorted(groups[row[:2]])
        count = row.value_count
        for name, rank in QUANTILES.items():
            assert row[name] in sorted_values
            assert bisect_left(sorted_values, row[name]) <= (rank + 0.005) * count + 1
            assert bisect_right(sorted_values, row[name]) >= (rank - 0.005) * count - 1


def assert_heavy_hitters(result, requests_df):
    counts = Counter(
        map(tuple, requests_df.select("day", "ip_addr").dropna().collect())
    )
    daily_totals = Counter(day for day, _ in counts.elements())
    reported = {row[:2]: row for row in result.collect()}
    assert reported.keys() >= {
        key for key, n in counts.items() if n >= 0.01 * daily_totals[key[0]]
    }
    for key, row in reported.items():
        assert row.day_requests == daily_totals[row.day]
        assert counts[key] >= 0.008 * row.day_requests
        assert abs(row.requests - counts[key]) <= 0.002 * row.day_requests


def test_heavy_hitters_with_high_cardinality_ip_addresses(spark):
    ip_addr_expr = (
        "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 127 = 1 THEN 'too few'"
        " WHEN id % 3 = 0 THEN 'a third' ELSE string(id) END AS ip_addr"
    )
    requests_df = spark.range(90_000).selectExpr(
        "DATE'2024-03-01' AS day", ip_addr_expr
    )
    assert_heavy_hitters(find_heavy_hitters(requests_df), requests_df)


def test_heavy_hitters_on_edge_case_log(spark, odd_dir):
    requests_df = Sources.parquet(spark, odd_dir).requests
    assert_heavy_hitters(query_approx_heavy_clients(spark, odd_dir), requests_df)

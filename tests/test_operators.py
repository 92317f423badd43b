"""Test the generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from showtally.functions.times import DAY, MICROSECOND, MINUTE, SECOND
from showtally.operators.airtime import build_front_show_timeline
from showtally.operators.components import connected_components
from showtally.operators.containment import (
    first_games,
    count_contained_games,
    with_has_game,
)
from showtally.operators.ranking import (
    exact_median,
    with_approx_rank,
    rank_distinct_values,
)
from showtally.operators.running import aggregate_as_of
from showtally.operators.salting import HOT_KEY_ROWS_OPTION, SaltedFrame
from showtally.operators.series import date_range, fill_calendar, on_days
from tests.comparison import assert_rows_equal
from tests.tables import at

START = at("03-09 22:00")


@pytest.fixture(scope="module")
def intervals():
    """Generate random shows and games for two rooms.

    Durations range from zero to years, and about a fifth of the intervals end before they start.
    """
    rng = Random(3)

    def make_interval():
        start = (
            START + rng.randrange(240) * MINUTE + rng.choice([0, 0, 1]) * MICROSECOND
        )
        duration = (
            rng.choice([0, 1, 60, 64, 65, 600, 3600, 7200, 10**5, 10**8]) * SECOND
        )
        return start, start + rng.choice([1, 1, 1, 1, -1]) * duration

    shows = [(rng.choice([1, 1, 2]), *make_interval(), "live") for _ in range(150)]
    games = [(rng.choice([1, 1, 2]), 1, *make_interval()) for _ in range(200)]
    return shows, games + games[:20]


def test_containment_matches_pairwise_comparison(sources_of, intervals):
    shows, games = intervals
    sources = sources_of(live_histories=shows, game_bonus_stats=games)
    game_starts_by_show = {
        (rid, start, close): [
            s for r, _, s, e in games if r == rid and s >= start and e <= close
        ]
        for rid, start, close, _ in shows
    }
    assert_rows_equal(
        with_has_game(sources.shows.drop("type"), sources.games),
        [(*show, bool(starts)) for show, starts in game_starts_by_show.items()],
    )
    assert_rows_equal(
        count_contained_games(sources.shows, sources.games).filter("games != 0"),
        [
            (*show, len(starts))
            for show, starts in game_starts_by_show.items()
            if starts
        ],
    )
    assert_rows_equal(
        first_games(sources.shows, sources.games),
        [
            (*show, min(starts))
            for show, starts in game_starts_by_show.items()
            if starts
        ],
    )


def test_front_show_is_latest_started_active_show(sources_of, intervals):
    shows = list({show[:2]: show for show in intervals[0]}.values())
    boundaries = {
        (rid, timestamp)
        for rid, start, close, _ in shows
        if start <= close
        for timestamp in (start, close + MICROSECOND)
    }
    expected = [
        (
            rid,
            t,
            max((s for r, s, c, _ in shows if r == rid and s <= t <= c), default=None),
        )
        for rid, t in boundaries
    ]
    assert_rows_equal(
        build_front_show_timeline(sources_of(live_histories=shows).shows).distinct(),
        expected,
    )


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_sums_across_blocks_and_includes_ties(spark, ahead):
    rng = Random(5)

    def make_key_and_time():
        return rng.choice("aab"), START + rng.randrange(60) * MINUTE

    events = [(*make_key_and_time(), rng.randrange(9)) for _ in range(80)]
    probes = [make_key_and_time() for _ in range(40)] + [("c", START)]
    result = aggregate_as_of(
        spark.createDataFrame(
            [*probes, (None, START), ("a", None)], "k string, t timestamp_ntz"
        ),
        spark.createDataFrame(events, "k string, t timestamp_ntz, v int"),
        ["k"],
        "t",
        {"v": F.sum},
        ahead,
    )

    def get_expected_sum(key, time):
        values = [
            v for k, t, v in events if k == key and (t >= time if ahead else t <= time)
        ]
        return sum(values) if values else None

    assert_rows_equal(
        result, [(*probe, get_expected_sum(*probe)) for probe in set(probes)]
    )


def test_ranks_and_medians_are_exact(spark):
    rng = Random(7)
    groups = {
        size: [rng.choice([-900, -1, 0, 1000, 1001, 1002, 10**12]) for _ in range(size)]
        for size in (1, 2, 7, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "k int, v bigint")
    assert_rows_equal(
        rank_distinct_values(df, ["k"], "v"),
        [
            (key, value, ties, sum(other < value for other in values), len(values))
            for key, values in groups.items()
            for value, ties in Counter(values).items()
        ],
    )
    medians = [(key, float(median(values))) for key, values in groups.items()]
    assert_rows_equal(exact_median(df, ["k"], "v"), medians)


def test_approx_rank_is_contiguous_and_ordered_by_score(spark):
    scored_df = spark.range(300).withColumn("score", F.col("id") % 4)
    rows = sorted(
        with_approx_rank(scored_df, "score", "id").collect(),
        key=lambda row: row.position,
    )
    assert [row.position for row in rows] == list(range(1, 301))
    assert [row.score for row in rows] == sorted(
        (n % 4 for n in range(300)), reverse=True
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, set_option, how):
    set_option(HOT_KEY_ROWS_OPTION, 10)
    skewed_df = spark.range(150).selectExpr(
        "id", "CASE WHEN id < 50 THEN 0 WHEN id < 90 THEN id END k"
    )
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS k", "id * 2 AS v")
    salted = SaltedFrame(skewed_df, "k")
    assert set(salted.hot_keys) == {0, None}
    expected = skewed_df.join(lookup_df, "k", how).collect()
    assert_rows_equal(salted.join(lookup_df, how), expected)
    with salted.pinned() as pinned:
        assert_rows_equal(pinned.join(lookup_df, how), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1999, n) for n in range(1000, 1100)]
    cycle = [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (3002, 3002)]
    edges_df = spark.createDataFrame(chain + star + cycle, "a int, b int")
    nodes_by_component = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        nodes_by_component[component].append(node)
    expected = [list(range(401)), [*range(1000, 1100), 1999], [3000, 3001, 3002]]
    assert list(nodes_by_component.values()) == expected


def test_calendar_gaps_are_filled_per_key(spark):
    first_day = date(2024, 2, 28)
    rows = [
        ("a", first_day, 1),
        ("a", first_day + 3 * DAY, 2),
        ("b", first_day + DAY, 3),
    ]
    series_df = spark.createDataFrame(rows, "k string, day date, v int")
    gaps = [("a", first_day + DAY, None), ("a", first_day + 2 * DAY, None)]
    assert_rows_equal(fill_calendar(series_df, ["k"]), rows + gaps)


def test_day_filter_uses_midnight_boundaries_and_allows_gaps(spark):
    included = [at("03-01"), at("03-02") - MICROSECOND, at("03-03")]
    excluded = [at("03-01") - MICROSECOND, at("03-02"), at("03-04"), None]
    df = spark.createDataFrame(
        [(time,) for time in included + excluded], "t timestamp_ntz"
    )
    assert_rows_equal(
        on_days(df, "t", [date(2024, 3, 1), date(2024, 3, 3)]), [(t,) for t in included]
    )
    assert_rows_equal(on_days(df, "t", []), [])
    with pytest.raises(ValueError, match="before the first day"):
        date_range(date(2024, 3, 2), date(2024, 3, 1))

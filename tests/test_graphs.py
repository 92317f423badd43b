"""Test graph algorithms against brute-force results and synthetic graphs with known structure."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from showtally.graphs import similarity
from showtally.graphs.communities import detect_fan_communities
from showtally.graphs.influence import query_host_influence_rank
from showtally.graphs.shared_devices import robot_distances
from showtally.graphs.similarity import find_similar_hosts
from showtally.operators.salting import BROADCAST_ROWS_OPTION, HOT_KEY_ROWS_OPTION
from tests.comparison import assert_rows_equal
from tests.odd_tables import make_edge_case_tables
from tests.tables import write_tables


def make_gift_row(sender, host):
    return sender, host, None, None, None


def test_pagerank_matches_closed_form_solution(spark, tmp_path, set_option):
    set_option(HOT_KEY_ROWS_OPTION, 10)
    chain_gifts = [
        make_gift_row(f"s{n}", 100 + n + step) for n in range(20) for step in (0, 1, 1)
    ]
    gifts = [
        *make_edge_case_tables(seed=4)["income_log"],
        *chain_gifts,
        make_gift_row("500", 500),
    ]
    weights = Counter(row[:2] for row in gifts if None not in row[:2])
    index = {
        node: n for n, node in enumerate({node for edge in weights for node in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for (sender, host), weight in weights.items():
        adjacency[index[sender], index[host]] = adjacency[
            index[host], index[sender]
        ] = weight
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(index), 0.15 / len(index))
    )

    rows = query_host_influence_rank(
        spark, write_tables(tmp_path, income_log=gifts)
    ).collect()
    assert {row.compere_id: row.senders for row in rows} == Counter(
        host for _, host in weights
    )
    for row in rows:
        assert row.score == pytest.approx(
            expected_scores[index[row.compere_id]], rel=5e-4
        )


@pytest.mark.parametrize(("narrow", "min_shared"), [(1, 2), (5, 2), (5, 1), (99, 2)])
def test_similar_hosts_match_brute_force_for_any_sender_degree_threshold(
    spark, set_option, monkeypatch, narrow, min_shared
):
    monkeypatch.setattr(similarity, "_BLOCK_HOSTS", 4)
    if min_shared == 1:
        set_option(HOT_KEY_ROWS_OPTION, 10)
        set_option(BROADCAST_ROWS_OPTION, 0)
    rng = Random(6)
    sender_degrees = [40, 40, 30, 12, *rng.choices([1, 2, 3, 5], k=50)]
    edges = [
        (str(s), host)
        for s, n in enumerate(sender_degrees)
        for host in rng.sample(range(40), n)
    ]
    senders_by_host = defaultdict(set)
    for sender, host in edges:
        senders_by_host[host].add(sender)
    expected = []
    for host, senders in senders_by_host.items():
        candidates = sorted(
            (
                -len(senders & other_senders) / len(senders | other_senders),
                other_host,
                len(senders & other_senders),
            )
            for other_host, other_senders in senders_by_host.items()
            if other_host != host and len(senders & other_senders) >= min_shared
        )
        for rank, (neg_jaccard, other_host, shared_count) in enumerate(
            candidates[:5], start=1
        ):
            expected.append((host, rank, other_host, shared_count, -neg_jaccard))
    edges_df = spark.createDataFrame(edges, "uuid string, compere_id bigint")
    assert_rows_equal(find_similar_hosts(edges_df, 5, min_shared, narrow), expected)


def test_detects_planted_communities(sources_of):
    rng = Random(8)
    gifts = [
        make_gift_row(None, 0),
        make_gift_row("nobody", None),
        make_gift_row("alone", 99),
    ]
    for group in range(4):
        for fan in range(25):
            hosts = rng.sample(range(10 * group, 10 * group + 5), 3) * 4
            gifts += [make_gift_row(f"{group}-{fan}", host) for host in hosts]
        gifts.append(make_gift_row(f"{group}-0", (10 * group + 10) % 40))
    rows = detect_fan_communities(sources_of(income_log=gifts).gifts).collect()
    expected = {("host", "99"): 99, ("sender", "alone"): 99}
    for group in range(4):
        expected |= {("host", str(10 * group + n)): 10 * group for n in range(5)}
        expected |= {("sender", f"{group}-{fan}"): 10 * group for fan in range(25)}
    assert sorted((row[:2], row.community) for row in rows) == sorted(expected.items())
    assert sum(row.gifts - row.gifts_inside for row in rows) == 2 * 4


def test_nearest_robot_breaks_ties_by_lowest_id(spark):
    devices_by_account = {
        "a": ["10", "x"],
        "b": ["9", "y"],
        "c": ["x", "y", "z"],
        "d": ["z", "w"],
    }
    devices_by_account |= {"e": ["w", "v"], "f": ["v", "70"], "apart": ["010"]}
    edges = [
        (account, device)
        for account, devices in devices_by_account.items()
        for device in devices
    ]
    robot_flags = [(9, True), (10, True), (70, True), (70, False), (None, True)]
    result = robot_distances(
        spark.createDataFrame(edges, "uuid string, device string"),
        spark.createDataFrame(robot_flags, "did bigint, is_robot boolean"),
    )
    expected = [
        ("a", 0, 10),
        ("b", 0, 9),
        ("f", 0, 70),
        ("c", 1, 9),
        ("e", 1, 70),
        ("d", 2, 9),
    ]
    assert_rows_equal(result, expected)

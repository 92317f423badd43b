"""Test hash-based URL rule matching against brute-force matching. All URLs are synthetic."""

import hashlib
from itertools import count, product

import pytest

from showtally.llm.url_filter import CRAWL_RULES, RULE_SCHEMA, apply_url_rules
from showtally.operators.salting import BROADCAST_ROWS_OPTION, HOT_KEY_ROWS_OPTION
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    assert_no_python_or_cross_join,
    add_conflicting_columns,
    create_df,
)

PAGE_SCHEMA = "page_id long, url string"


def test_parses_and_classifies_example_urls(spark):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "HTTP://WWW.Example.NET/en/x?y/z",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://myexample.net/en/#a?b", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x?://É.ORG/fr/http://net/\n",
            "É.org",
            "/fr/http://net/\n",
            "org/fr/",
            "allow",
        ),
        ("http://planet/", "planet", "/", None, "allow"),
        (f"://{long_host}{'/b' * 20_000}", long_host, "/b" * 20_000, "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (None, cases[1]), (None, cases[1]), (0, cases[1])]
    pages = add_conflicting_columns(
        create_df(spark, [(page_id, case[0]) for page_id, case in rows], PAGE_SCHEMA)
    )
    result = apply_url_rules(pages, create_df(spark, CRAWL_RULES, RULE_SCHEMA))
    assert_no_python_or_cross_join(result)
    assert_rows_equal(result, [(page_id, *case[1:]) for page_id, case in rows])


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_rule_precedence_matches_brute_force(spark, set_option, broadcast_rows):
    set_option(BROADCAST_ROWS_OPTION, broadcast_rows)
    set_option(HOT_KEY_ROWS_OPTION, 3)
    rules = [("allow", "t", "/ab"), ("block", "a.t", "/"), ("allow", "b.t", "/a")]
    rules += [("block", "b.t", "/a"), ("allow", "b.a.t", ""), ("allow", "t", "/ab/")]
    invalid_rules = [
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "t", "/"),
        ("maybe", "t", "/"),
    ]
    input_rules = [*rules, *rules, *invalid_rules, ("allow", "B.A.T", None)]
    hosts = ["", "t", "a.t", "b.t", "b.a.t", "ba.t", "t.u"]
    paths = ["", "/", "/a", "/abc", "/ab/c"]
    rows, expected = [], []
    for page_id, (host, path) in enumerate(product(hosts, paths)):
        matches = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, _, verdict, rule = max(matches, default=(0, 0, "block", None))
        rows.append((page_id, f"http://{host}{path}"))
        expected.append((page_id, host, path, rule, verdict))
    result = apply_url_rules(
        create_df(spark, rows, PAGE_SCHEMA),
        create_df(spark, input_rules, RULE_SCHEMA),
        "block",
    )
    assert_rows_equal(result, expected)


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_hash = {}
    for host in (f"h{i}" for i in count()):
        colliding_host = host_by_hash.setdefault(
            hashlib.sha256(f"{host}?/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    pages = create_df(
        spark, [(1, f"http://{host}/"), (2, f"http://{colliding_host}/")], PAGE_SCHEMA
    )
    result = apply_url_rules(
        pages, create_df(spark, [("block", host, "/")], RULE_SCHEMA)
    )
    assert_rows_equal(result.select("page_id", "verdict"), [(1, "block"), (2, "allow")])


def test_handles_empty_pages_or_rules(spark):
    rules = create_df(spark, CRAWL_RULES, RULE_SCHEMA)
    pages = create_df(spark, [(1, "a://net/")], PAGE_SCHEMA)
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert_rows_equal(
        apply_url_rules(pages, rules.limit(0)), [(1, "net", "/", None, "allow")]
    )

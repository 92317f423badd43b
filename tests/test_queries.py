"""Test every query against its reference SQL on edge-case, sample and empty tables.

Query planning dominates the runtime on inputs this small, so the checks run in a thread pool, each
in its own SparkSession, and each test only waits for the corresponding future.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from showtally.catalog import all_queries, get_query_sql
from showtally.operators.salting import HOT_KEY_ROWS_OPTION
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
CASES = [
    (tables, name)
    for name, query in QUERIES.items()
    for tables in (("odd", "sample", "empty") if get_query_sql(query) else ("empty",))
]


def check_query(session, name: str, data_dir: str) -> None:
    result = QUERIES[name](session, data_dir)
    if sql := get_query_sql(QUERIES[name]):
        assert_matches_sql(result, sql, data_dir)
    else:
        assert len(result.collect()) == (168 if name == "active_users_forecast" else 0)


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir, small_dir, empty_dir):
    data_dirs = {"odd": odd_dir, "sample": small_dir, "empty": empty_dir}
    selected_tests = [
        item for item in request.session.items if item.function is test_query
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for item in selected_tests:
        tables = item.callspec.params["tables"]
        name = item.callspec.params["name"]
        session = spark.newSession()
        if tables == "odd":
            session.conf.set(HOT_KEY_ROWS_OPTION, 3)
        futures[tables, name] = pool.submit(
            check_query, session, name, data_dirs[tables]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(checks, tables, name):
    checks[tables, name].result()


@pytest.mark.parametrize("name", ["host_history", "recharge_history"])
def test_history_series_are_sorted_by_day_ascending(spark, small_dir, name):
    days = [row.day for row in QUERIES[name](spark, small_dir).collect()]
    assert days == sorted(days) and len(days) > 1

"""Test the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from showtally.catalog import get_query_sql
from showtally.llm.near_duplicates import query_near_duplicate_groups
from showtally.llm.url_filter import query_url_verdicts
from showtally.llm.warc import query_archived_pages
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "query", [query_near_duplicate_groups, query_archived_pages, query_url_verdicts]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), get_query_sql(query), medium_dir)

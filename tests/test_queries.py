"""Test the built-in queries against their SQL equivalents and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from daybook.queries import sql_versions
from daybook.queries.catalog import all_queries
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = sql_versions()
SALTED_QUERIES = [
    "location_variants",
    "overlapping_activities",
    "similar_title_pairs",
    "similar_titles",
    "title_families",
    "title_tfidf",
    "top_terms_by_schedule",
    "utilization_ranking",
]


@cache
def run_side_by_side(spark, test_function, query_names, data_dir):
    """Run all of a test's queries concurrently, since queries on small tables are mostly idle."""

    def run_query(name):
        return QUERIES[name](sessions[name], data_dir).toArrow()

    sessions = {name: spark.newSession() for name in query_names}
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.fixture
def result_on(spark, request, name):
    """Return a function that gets the result of the query under test for a data directory."""
    test_items = (
        item for item in request.session.items if item.function is request.function
    )
    query_names = frozenset(item.callspec.params["name"] for item in test_items)
    return lambda data_dir: run_side_by_side(
        spark, request.function, query_names, data_dir
    )[name].result()


def assert_matches_sql(actual, name, data_dir):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(result_on, empty_dir, name):
    assert result_on(empty_dir).num_rows == 0

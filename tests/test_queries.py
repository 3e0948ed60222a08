"""Test the catalog queries against their reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from marginpost.queries.catalog import QUERIES
from marginpost.queries.expected import list_queries_with_sql
from tests.builders import assert_same_rows, collect_records, run_duckdb_query


@pytest.fixture(scope="module")
def started() -> dict[tuple[str, str], Future]:
    return {}


@pytest.fixture
def run_query(request, started):
    """Run all of a test's selected queries concurrently, since each uses only one core."""

    def run(session, data_dir: str, name: str) -> list[dict]:
        if (data_dir, name) not in started:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for query_name in (case.callspec.params["name"] for case in cases):
                    started[data_dir, query_name] = pool.submit(
                        lambda query: collect_records(query(session, data_dir)),
                        QUERIES[query_name],
                    )
        return started[data_dir, name].result()

    return run


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql_on_edge_case_rows(
    run_query, strained_spark, awkward_dir, name
):
    expected = run_duckdb_query(name, awkward_dir).to_pylist()
    assert expected
    assert_same_rows(run_query(strained_spark, awkward_dir, name), expected)


@pytest.mark.parametrize("name", list(QUERIES))
def test_query_handles_empty_tables(run_query, spark, empty_dir, name):
    expected_count = 4 if name == "cleaning_audit" else 0
    assert len(run_query(spark, empty_dir, name)) == expected_count

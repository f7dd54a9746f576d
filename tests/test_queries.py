"""Tests comparing catalog queries with their DuckDB reference SQL."""

import os
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from apexwatch.operators import joins
from apexwatch.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_sql, settings, write_tables

SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Compute Spark and DuckDB results for the selected tests, concurrently since planning dominates small queries."""
    data_dirs = {"odd": odd_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["typical"] = request.getfixturevalue("sample_dir")

    def compute_results(name: str, tables: str):
        if tables not in data_dirs:
            pytest.skip("there are no sample tables")
        return QUERIES[name](spark, data_dirs[tables]).toArrow(), run_sql(
            SQL_BY_QUERY[name], data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compute_results, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["typical", "odd"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "dns_history_timeline",
        "pivot_from_flagged",
        "ptr_asof_records",
        "related_domains",
        "cname_chain_targets",
    ],
)
def test_query_matches_reference_sql_with_salted_keys(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    with settings({"spark.sql.shuffle.partitions": 50}):
        assert_same_rows(
            QUERIES[name](spark, odd_dir).toArrow(),
            run_sql(SQL_BY_QUERY[name], odd_dir),
        )


@pytest.mark.parametrize(
    "name",
    [
        "hosting_by_network",
        "corpus_stats",
        "infrastructure_clusters",
        "zone_state_stream",
    ],
)
def test_query_handles_empty_feeds(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, {})
    assert_same_rows(
        QUERIES[name](spark, data_dir).toArrow(), run_sql(SQL_BY_QUERY[name], data_dir)
    )

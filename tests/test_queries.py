"""Tests for every named query against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadflow.plans import all_queries
from tests.comparing import assert_same_table, run_sql, get_sql_statements

QUERIES = all_queries()
STATEMENTS = get_sql_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        tables: request.getfixturevalue(tables)
        for tables in {params["tables"] for params in selected_params}
    }

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (params["name"], params["tables"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_reference_sql(request, results, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(results, name, tables):
    result = results[name, tables].result()
    assert result.num_rows == 0
    assert result.num_columns > 0

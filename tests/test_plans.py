"""Tests that compare each built-in query with its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from quakelake.cli import discover_queries
from tests.compare import assert_matches_sql

PLANS = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def data_dirs(awkward_dir, sample_dir, empty_dir):
    return {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future per selected case, run concurrently as one small query leaves most cores idle."""

    def run_query(name, tables):
        return PLANS[name](spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    assert_matches_sql(
        results[name, tables].result(), SQL_STATEMENTS[name], data_dirs[tables]
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", PLANS)
def test_query_handles_empty_input(results, name, tables):
    expected_row_counts = {
        "avg_daily_count": 1,
        "report_run": 1,
        "region_month_rollup": 1,
        "approx_distinct_events": 1,
        "table_check": 34,
        "smoothed_rate_map": 180 * 360,
    }
    assert results[name, tables].result().num_rows == expected_row_counts.get(name, 0)

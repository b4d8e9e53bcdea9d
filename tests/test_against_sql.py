"""Check queries against their DuckDB reference SQL on realistic and edge-case data, and test empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barmart.catalog import QUERIES
from barmart.crosscheck import has_sql, load_sql
from tests.compare import assert_matches_sql, to_sorted_rows


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Provide a future for each selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_query(name, input_dir):
        return QUERIES[name](spark.newSession(), str(input_dir)).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name, tables = item.callspec.params["name"], item.callspec.params["tables"]
            # Give each case a unique path so that cases cannot share cached plans.
            input_dir = tmp_path_factory.mktemp(name) / "tables"
            input_dir.symlink_to(request.getfixturevalue(tables))
            futures[name, tables] = pool.submit(run_query, name, input_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["market_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(request, results, name, tables):
    actual = results[name, tables].result()
    assert_matches_sql(actual, load_sql(name), request.getfixturevalue(tables))


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name, tables):
    market_total_rows = [("market", "", 0, None, None, None)]
    expected = market_total_rows if name == "approx_volume_quantiles" else []
    assert to_sorted_rows(results[name, tables].result()) == expected

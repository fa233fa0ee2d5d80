"""Test every query on sample, edge-case and empty tables, against reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallyline.catalog import QUERIES
from tallyline.crosscheck import build_crosscheck_sql, has_crosscheck
from tests.builders import write_ledger, write_odd_ledger
from tests.compare import assert_same_rows, run_sql
from tests.conditions import simulate_large_data


def check(spark, name, folder, is_empty):
    query = QUERIES[name]
    result_df = query(spark, folder)
    if has_crosscheck(query):
        expected = run_sql(folder, build_crosscheck_sql(query))
        assert_same_rows(result_df, expected)
        assert (expected.num_rows == 0) == is_empty
    else:
        arrow_table = result_df.toArrow()
        assert not any(column.null_count for column in arrow_table.columns)
        assert arrow_table.num_rows == 0 or not is_empty


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(request, spark, sample_dir, tmp_path_factory):
    """Run the selected checks on one ledger concurrently, as a single check leaves cores idle."""
    dataset = request.param
    if dataset == "sample":
        folder = sample_dir
    else:
        write_dataset = write_odd_ledger if dataset == "odd" else write_ledger
        folder = write_dataset(tmp_path_factory.mktemp(dataset))
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and item.callspec.params["checks"] == dataset
    ]
    with (
        simulate_large_data(spark, 100) if dataset == "odd" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(check, spark, name, folder, dataset == "empty")
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_result_is_valid(checks, name):
    checks[name].result()

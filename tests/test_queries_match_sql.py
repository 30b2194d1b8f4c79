"""Every query with a DuckDB reference implementation returns exactly the same rows as it."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlake.queries.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    capture_write_plans,
)

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_reference_sql(name: str) -> str | None:
    module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(module, name.upper(), None)


def assert_scalable(plan: str) -> None:
    assert not [node for node in UNSCALABLE_NODES if node in plan]


def run_query(spark, name: str, data_dir: str):
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(get_physical_plan(result_df))
    return result_df.toArrow()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, data_dirs):
    """Run the selected queries concurrently and yield the data directory and their futures.

    A query fails if its result or any intermediate write has an unscalable physical plan.
    """
    data_dir = data_dirs[request.param]
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    query_names = [case["name"] for case in cases if case["results"] == request.param]
    with capture_write_plans(assert_scalable), ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        yield data_dir, {
            name: pool.submit(run_query, spark, name, data_dir) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(get_reference_sql(name), data_dir))

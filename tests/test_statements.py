"""Tests that each job with a reference SQL statement matches that statement's result in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans import statements
from tallyhouse.plans.registry import JOBS
from tests import messy
from tests.plans import executed_plans
from tests.support import (
    NO_COALESCE_CONF,
    Shop,
    query_duckdb,
    assert_same_result,
    configured,
    get_physical_plan,
)

STATEMENTS = statements.load()


def assert_no_slow_operator(df) -> None:
    plan = get_physical_plan(df)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


def compare(spark, job: str, data_dir: str) -> None:
    result = JOBS[job](spark, data_dir)
    assert_same_result(result, query_duckdb(data_dir, STATEMENTS[job]))
    assert_no_slow_operator(result)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield a comparison future per selected job on one dataset.

    Jobs run concurrently because each leaves most cores idle. For the sample dataset, teardown
    also checks the plan of every DataFrame they wrote or materialized for slow operators.
    """
    shop = Shop(spark, tmp_path_factory.mktemp("shop"))
    if request.param == "sample":
        data_dir, conf = str(data_root / "sf0.01"), {}
    elif request.param == "awkward":
        data_dir, conf = messy.populate_shop(shop, seed=1).data_dir, NO_COALESCE_CONF
    else:
        data_dir, conf = shop.complete().data_dir, {}
    selected_tests = {test.name for test in request.session.items}
    with configured(spark, conf), executed_plans(spark) as plans, ThreadPoolExecutor(
        4
    ) as pool:
        yield {
            job: pool.submit(compare, spark, job, data_dir)
            for job in STATEMENTS
            if f"test_job_matches_its_statement[{request.param}-{job}]"
            in selected_tests
        }
        pool.shutdown(cancel_futures=True)
    for df in plans if request.param == "sample" else []:
        assert_no_slow_operator(df)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_its_statement(comparisons, job):
    comparisons[job].result()

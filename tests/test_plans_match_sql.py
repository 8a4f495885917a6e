"""Check that each plan with reference SQL returns exactly what that SQL returns in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.cli import PLANS
from ledgerloom.plans import statements_sql
from tests.comparison import assert_matches_sql


def _find_reference_sql(plan_name: str) -> str | None:
    module_name = f"{PLANS[plan_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan_name.upper(), None)


REFERENCE_SQL = {name: sql for name in PLANS if (sql := _find_reference_sql(name))}
REFERENCE_SQL["transpose_statements"] = statements_sql.PROCESS_STATEMENTS


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected plans, run concurrently as query planning dominates runtime."""

    def run_plan(name: str, data_dir: str):
        return PLANS[name](spark, data_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [
        (case["name"], request.getfixturevalue(case["data_dir"])) for case in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_sql(results, data_dir, name):
    assert_matches_sql(results[name, data_dir].result(), data_dir, REFERENCE_SQL[name])

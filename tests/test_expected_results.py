"""Test every plan that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatehouse.cli import COMMANDS
from gatehouse.plans.expected import load_expected_sql
from gatehouse.session import session_settings
from tests.compare import assert_tables_equal, run_duckdb_sql
from tests.settings import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS

EXPECTED_SQL = load_expected_sql()
SETTINGS = {"sample_dir": {}, "awkward_dir": LARGE_DATA_SETTINGS | NON_UTC_SETTINGS}


@pytest.fixture(scope="module", params=SETTINGS)
def results(request, spark):
    """Return an (actual, expected) future per selected plan. Small plans are mostly idle, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_plans = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_plan_and_sql(name: str):
        return COMMANDS[name](spark, data_dir).toArrow(), run_duckdb_sql(
            EXPECTED_SQL[name], data_dir
        )

    with session_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        return {
            name: pool.submit(run_plan_and_sql, name) for name in sorted(selected_plans)
        }


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_plan_matches_reference_sql(results, name):
    assert_tables_equal(*results[name].result())

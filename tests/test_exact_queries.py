"""Compare every exact query with a brute-force reference implementation in plain Python."""

import pytest

from namesieve.plans.catalog import QUERIES
from tests.brute_force.catalog import EXPECTED
from tests.helpers import SCENARIOS, assert_same_rows, rows, run_cases_concurrently


@pytest.fixture(scope="module")
def exact_results(request, scenarios):
    def run_query(scenario, name):
        session, tables = scenarios[scenario]
        return rows(QUERIES[name](session, tables.folder))

    return run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("name", EXPECTED)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_equals_brute_force(exact_results, scenarios, scenario, name):
    _, tables = scenarios[scenario]
    assert_same_rows(
        exact_results[scenario, name].result(), EXPECTED[name](tables.world)
    )

"""Every job runs on empty input tables without failing or producing spurious rows."""

from __future__ import annotations

import pytest

from staymart.registry import JOBS
from tests.comparing import collect_rows

EXPECTED_TOTALS = {
    "run_snapshots_end_to_end": [(0, 0, 0, 0, None, None, None, 0, 0, 0)],
    "run_all_analyses": [("market_overview", 1, None)],
    "market_overview": [(0, None, None, None, 0, 0, 0)],
    "calendar_totals": [(0, 0, 0)],
}


@pytest.fixture(scope="module")
def results(spark, empty_dir, sweep):
    return sweep(lambda name: collect_rows(JOBS[name](spark, empty_dir)))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(results, name):
    assert results[name].result() == EXPECTED_TOTALS.get(name, [])

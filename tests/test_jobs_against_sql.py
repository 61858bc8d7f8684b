"""Every job with an equivalent SQL query returns the same columns and rows as that query in DuckDB."""

from __future__ import annotations

import pytest

from staymart.plain_sql import build_job_sql
from staymart.plans.reporting import ANALYSIS_NAMES
from staymart.registry import JOBS
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if build_job_sql(job)]
ORDERED_JOBS = {
    *ANALYSIS_NAMES,
    "most_reviewed_listings_true_count",
    "listings_by_price",
    "dearest_listings",
    "cheapest_listings",
}


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, sweep):
    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir),
            build_job_sql(JOBS[name]),
            data_dir,
            ordered=name in ORDERED_JOBS,
        )

    return sweep(compare_with_sql)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()

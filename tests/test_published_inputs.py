"""Tests that reports return the same results on published warehouse tables as on the raw source tables."""

from __future__ import annotations

import pytest

from staymart.plain_sql import build_job_sql
from staymart.plans import publish
from staymart.registry import JOBS
from staymart.sources import inputs
from tests.comparing import assert_matches_sql

# One job for each way of reading the inputs.
JOB_NAMES = (
    "most_reviewed_listings",
    "monthly_review_volume",
    "market_cube",
    "duplicate_key_audit",
    "price_outliers",
    "merge_latest_nights",
)


@pytest.fixture(scope="module")
def comparisons(spark, awkward_dir, sweep, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    publish.publish_all(
        spark, inputs.read_raw_tables(spark, awkward_dir), warehouse_dir
    )
    return sweep(
        lambda name: assert_matches_sql(
            JOBS[name](spark, warehouse_dir), build_job_sql(JOBS[name]), awkward_dir
        )
    )


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_on_published_tables(comparisons, name):
    comparisons[name].result()

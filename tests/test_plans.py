"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from staymart.market import analyses
from staymart.plans import ingest, publish
from staymart.registry import JOBS
from staymart.schemas import CALENDAR
from staymart.sources import csv_files, deliveries, inputs

CALENDAR_REPORTS = (
    "price_by_room_and_neighbourhood",
    "daily_availability",
    "most_reviewed_listings",
    "multi_listing_hosts",
    "market_overview",
    "availability_runs",
    "monthly_occupancy_and_revenue",
    "calendar_gaps",
    "booking_pickup",
    "price_quantiles",
    "price_by_review_band",
    "event_price_uplift",
)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", CALENDAR_REPORTS)
def test_calendar_is_scanned_once_and_aggregated_before_shuffle(
    spark, awkward_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, awkward_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    (scan,) = re.finditer(r"FileScan parquet \[[^\]]*\b(available|price|date)#", plan)
    downstream_operators = re.findall(
        r"Exchange|Join|Window|HashAggregate", plan[: scan.start()]
    )
    assert downstream_operators[-1] == "HashAggregate"


def test_price_analysis_prunes_unused_columns(spark, awkward_dir):
    plan = get_executed_plan(JOBS["priciest_neighbourhoods"](spark, awkward_dir))
    scans = {
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    }
    assert scans == {"id,neighbourhood_cleansed", "listing_id,price"}
    assert "TakeOrderedAndProject" in plan


def test_filters_are_pushed_down_to_published_table(spark, awkward_dir, tmp_path):
    calendar = publish.publish(
        inputs.raw(spark, awkward_dir, CALENDAR), CALENDAR, str(tmp_path)
    ).read()
    listings = inputs.listings(spark, awkward_dir, "neighbourhood_cleansed")
    plan = get_executed_plan(
        analyses.priciest_neighbourhoods(
            listings, calendar.filter("city = 'north_bay'")
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*north_bay", plan)
    assert "GreaterThan(price,0.0)" in plan


def test_file_content_is_unpacked_without_being_shuffled(spark, awkward_dir):
    landed_df = inputs.table(spark, awkward_dir, "landed_files")
    plan = get_executed_plan(
        csv_files.unpack(deliveries.get_latest(landed_df), landed_df)
    )
    assert (
        "Exchange"
        not in plan[: re.search(r"FileScan parquet \[[^\]]*content#", plan).start()]
    )


def test_records_are_repaired_only_after_blocks_are_repartitioned(spark, awkward_dir):
    landed_df = inputs.table(spark, awkward_dir, "landed_files")
    repartitioned_df = csv_files.repartition_blocks(
        csv_files.unpack(deliveries.get_latest(landed_df), landed_df)
    )
    for df in (
        csv_files.read_valid_blocks(landed_df),
        csv_files.raw_rows(repartitioned_df, CALENDAR),
    ):
        after_shuffle, _, before_shuffle = get_executed_plan(df).partition("Exchange")
        assert (
            "zip_with" in after_shuffle
            and "zip_with" not in before_shuffle
            and "MapInArrow" in before_shuffle
        )


def test_ledger_statistics_are_aggregated_before_shuffle(spark, awkward_dir, tmp_path):
    with ingest.started_run(
        inputs.table(spark, awkward_dir, "landed_files"), str(tmp_path)
    ) as run:
        downstream_plan = get_executed_plan(run.ledger_entries(CALENDAR)).partition(
            "InMemoryTableScan"
        )[0]
    assert re.findall("Exchange|HashAggregate", downstream_plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_text_rule_is_traced_without_a_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_executed_plan(
        JOBS["trace_text_rule"](spark, awkward_dir)
    )

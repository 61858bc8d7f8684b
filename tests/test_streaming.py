"""Tests that streams match batch results in any arrival order and recover from a crash between write and checkpoint."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from staymart.plain_sql import build_job_sql
from staymart.plans import ingest
from staymart.schemas import DATASETS, REVIEWS
from staymart.sources import tables
from staymart.sources.catalog import Database
from staymart.streaming import jobs
from staymart.streaming.file_ingest import StreamingWarehouse
from staymart.streaming.sinks import IncrementalTable
from tests import brute_force
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_delivery,
    get_file_mtimes,
    make_deliveries_df,
    read_rows,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def append_input_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    write_rows(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)


def run_with_crash_and_restart(
    spark,
    job,
    table: str,
    rows: list[dict],
    base_dir: Path,
    monkeypatch,
    sink: tuple[type, str],
):
    """Process randomly ordered rows in three runs, failing the second after its write but before its checkpoint."""
    original_write = getattr(*sink)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("crash")

    random.Random(4).shuffle(rows)
    job_args = spark, str(base_dir / "in"), str(base_dir / "out")
    append_input_file(base_dir / "in", table, rows[0::3])
    job(*job_args)
    append_input_file(base_dir / "in", table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(*sink, write_then_fail)
        job(*job_args)
    append_input_file(base_dir / "in", table, rows[2::3])
    return job(*job_args)


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_daily_availability, "raw_calendar"),
        (jobs.stream_monthly_reviews, "raw_reviews"),
        (jobs.stream_neighbourhood_prices, "raw_calendar"),
        (jobs.stream_listing_price_changes, "raw_listings"),
    ],
)
def test_report_applies_rows_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    if job is jobs.stream_neighbourhood_prices:
        append_input_file(
            tmp_path / "in", "raw_listings", read_rows(awkward_dir, "raw_listings")
        )
    rows = read_rows(awkward_dir, table)
    result_df = run_with_crash_and_restart(
        spark, job, table, rows, tmp_path, monkeypatch, (IncrementalTable, "update")
    )
    assert_matches_sql(result_df, build_job_sql(job), awkward_dir)


def test_file_ingest_matches_latest_deliveries_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = read_rows(awkward_dir, "landed_files")
    sink = (StreamingWarehouse, "load_batch")
    run_with_crash_and_restart(
        spark,
        jobs.stream_file_ingest,
        "landed_files",
        rows,
        tmp_path,
        monkeypatch,
        sink,
    )
    warehouse = StreamingWarehouse(spark, str(tmp_path / "out"))
    latest_deliveries = brute_force.parse_deliveries(rows)
    database = Database(spark, "streamed", warehouse.folder)
    database.rebuild()
    ingest.ingest(make_deliveries_df(spark, *rows), f"{tmp_path}/batch")
    for dataset in DATASETS:
        assert_same_rows(
            database.table(dataset),
            collect_rows(
                tables.get_published_table(spark, f"{tmp_path}/batch", dataset).read()
            ),
        )
        assert (
            spark.read.parquet(warehouse.table(dataset).folder).columns
            == dataset.schema.names
        )
        assert_same_rows(
            database.table(dataset).drop("processed_date"),
            brute_force.expected_table_rows(latest_deliveries, dataset),
        )
    statuses = dict(warehouse.ledger.read().select("delivery_id", "status").collect())
    assert all(
        statuses[delivery.delivery_id] == delivery.status
        for delivery in latest_deliveries
    )


def test_only_a_newer_delivery_replaces_a_file(spark, tmp_path):
    file_name = "a_2025-01-15_reviews.csv.gz"
    steps = [
        (make_delivery(1, file_name, b"id\n1\n", hour=5), [("1",)]),
        (make_delivery(2, file_name, b"id\n2\n", hour=4), [("1",)]),
        (make_delivery(3, file_name, b"cut", hour=6, packed=True), []),
        (make_delivery(4, file_name, b"id\n4\n", hour=5), []),
    ]
    for delivery, expected in steps:
        append_input_file(tmp_path / "in", "landed_files", [delivery])
        jobs.stream_file_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        assert_same_rows(
            StreamingWarehouse(spark, f"{tmp_path}/out")
            .table(REVIEWS)
            .read()
            .select("id"),
            expected,
        )


def test_late_rows_update_and_retract_stored_price_changes(spark, tmp_path):
    steps = [
        ({JANUARY: "100", MARCH: "150"}, [(MARCH, JANUARY, 1.5)]),
        ({FEBRUARY: "150"}, [(FEBRUARY, JANUARY, 1.5)]),
        ({FEBRUARY: "100", MARCH: "100"}, []),
    ]
    for prices, expected in steps:
        rows = [
            {"id": "1", "city": "a", "snapshot_date": day, "price": price}
            for day, price in prices.items()
        ]
        append_input_file(tmp_path / "in", "raw_listings", rows)
        changes_df = jobs.stream_listing_price_changes(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
        assert_same_rows(
            changes_df.select("snapshot_date", "previous_snapshot", "price_ratio"),
            expected,
        )


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_monthly_reviews, "raw_reviews"),
        (jobs.stream_listing_price_changes, "raw_listings"),
        (jobs.stream_daily_availability, "raw_calendar"),
    ],
)
def test_new_row_reads_and_writes_one_partition_without_state_store(
    spark, tmp_path, monkeypatch, job, table
):
    rows = [
        {
            "id": str(i),
            "date": f"2024-0{1 + i % 6}-01",
            "price": str(day.month),
            "snapshot_date": day,
        }
        for i in range(30)
        for day in (JANUARY, FEBRUARY)
    ]
    append_input_file(tmp_path / "in", table, [row | {"city": "a"} for row in rows])
    job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    (output_dir,) = (tmp_path / "out").iterdir()
    mtimes_before = get_file_mtimes(output_dir / "table")
    scanned_partitions = set()
    original_scan = tables.PartitionedTable.scan

    def scan_spy(self, partitions):
        scanned_partitions.update(partitions)
        return original_scan(self, partitions)

    monkeypatch.setattr(tables.PartitionedTable, "scan", scan_spy)
    monkeypatch.setattr(IncrementalTable, "read", lambda *_: spark.range(0))
    append_input_file(
        tmp_path / "in",
        table,
        [rows[-1] | {"city": "a", "date": "2024-03-02", "price": "0.5"}],
    )
    job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    written_partitions = {
        Path(file).parent
        for file in get_file_mtimes(output_dir / "table").keys() - mtimes_before.keys()
    }
    assert len(scanned_partitions) == len(written_partitions) == 1
    assert not (output_dir / "checkpoint/state").exists()

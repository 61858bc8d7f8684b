"""Tests for persisted data quality audit output and edge cases missing from the sample tables."""

from __future__ import annotations

from staymart.quality import jobs
from staymart.schemas import DATASETS, PARSED_TYPES, Kind
from tests.brute_force import clean_cell
from tests.builders import APRIL, FEBRUARY, JANUARY, MARCH, read_rows, write_data_dir
from tests.comparing import assert_same_rows


def test_unparseable_rows_are_quarantined_once_with_raw_values(
    spark, awkward_dir, tmp_path
):
    jobs.quarantine_unparsed_values(spark, awkward_dir, str(tmp_path))
    for dataset in DATASETS:
        expected = []
        for row in read_rows(awkward_dir, f"raw_{dataset.name}"):
            invalid_columns = [
                column
                for column, kind in dataset.cells.items()
                if kind in PARSED_TYPES
                and clean_cell(row[column], Kind.PLAIN)
                and clean_cell(row[column], kind) is None
            ]
            expected += [(*row.values(), invalid_columns)] if invalid_columns else []
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/quarantine/{dataset.name}"), expected
        )


def test_volume_check_flags_missing_truncated_and_doubled_snapshots(spark, tmp_path):
    def make_rows(*counts: int) -> list[dict]:
        snapshot_dates = (JANUARY, FEBRUARY, MARCH, APRIL)
        return [
            {"city": "a", "snapshot_date": day}
            for day, count in zip(snapshot_dates, counts)
            for _ in range(count)
        ]

    data_dir = write_data_dir(
        tmp_path,
        raw_listings=make_rows(8, 10, 7, 14),
        raw_reviews=make_rows(0, 8, 0, 6),
    )
    results = (
        jobs.snapshot_volume_check(spark, data_dir).orderBy("snapshot_date").collect()
    )
    assert {
        name: [row.status for row in results if row.dataset == name]
        for name in {row.dataset for row in results}
    } == {
        "listings": ["first", "ok", "shrunk", "grown"],
        "calendar": ["missing"] * 4,
        "reviews": ["missing", "first", "missing", "ok"],
    }

"""Test that compaction rewrites only partitions with too many files and preserves every row."""

from __future__ import annotations

import math

import pytest

from staymart import cli
from staymart.cleaning.tables import clean
from staymart.plans import compaction
from staymart.schemas import REVIEWS
from staymart.sources import storage, tables
from tests.builders import JANUARY, get_file_mtimes, make_df
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    """Build a table with duplicate rows and null IDs: six files in each of two city partitions, one in a third."""
    reviews_table = tables.get_published_table(spark, str(tmp_path), REVIEWS)
    for cities, file_count in ((("a/b", ""), 6), (("tidy",), 1)):
        rows = [
            (review_id, city, JANUARY)
            for city in cities
            for review_id in [None, "7", *map(str, range(100))] * 2
        ]
        raw_df = make_df(spark, "id STRING, city STRING, snapshot_date DATE", rows)
        reviews_table.write(clean(raw_df.repartition(file_count), REVIEWS))
    return reviews_table


def test_fragmented_partitions_are_compacted_within_target_file_count(table, tmp_path):
    rows = collect_rows(table.read())
    single_file_mtimes = get_file_mtimes(tmp_path / "reviews/city=tidy")
    max_partition_bytes = (
        compaction.get_partition_file_stats(table)
        .selectExpr("max(stored_bytes)")
        .first()[0]
    )
    report = {
        row.city: row
        for row in compaction.compact(
            table, math.ceil(max_partition_bytes / 3)
        ).collect()
    }
    assert {city: row.files_before for city, row in report.items()} == {
        "": 6,
        "a/b": 6,
        "tidy": 1,
    }
    assert all(
        1 <= row.files_after <= 3 and row.row_count == 204 for row in report.values()
    )
    assert get_file_mtimes(tmp_path / "reviews/city=tidy") == single_file_mtimes

    cli.main(["compact", str(tmp_path)])
    assert len(list(tmp_path.glob("reviews/*/*/*.parquet"))) == 3
    assert_same_rows(table.read(), rows)


def test_original_files_are_preserved_on_row_count_mismatch(
    table, tmp_path, monkeypatch
):
    mtimes_before = get_file_mtimes(tmp_path)
    original_materialized = storage.materialized
    monkeypatch.setattr(
        storage,
        "materialized",
        lambda df, label: original_materialized(df.limit(300), label),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(table)
    assert get_file_mtimes(tmp_path) == mtimes_before

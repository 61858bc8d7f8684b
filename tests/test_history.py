"""Snapshot merges are idempotent and order-independent, and leave unaffected partitions unchanged."""

from __future__ import annotations

from operator import itemgetter

import pytest

from staymart.cleaning.tables import clean
from staymart.history import jobs, merges
from staymart.plain_sql import build_job_sql
from staymart.schemas import LISTINGS, REVIEWS
from staymart.sources import inputs
from tests.builders import FEBRUARY, JANUARY, get_file_mtimes, make_df
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "job",
    [jobs.upsert_current_listings, jobs.merge_review_history, jobs.merge_latest_nights],
)
def test_late_and_duplicate_snapshots_produce_same_table(
    spark, awkward_dir, monkeypatch, job
):
    original_snapshots = inputs.snapshots
    monkeypatch.setattr(
        inputs,
        "snapshots",
        lambda *args: itemgetter(2, 3, 0, 2, 1)(list(original_snapshots(*args))),
    )
    assert_matches_sql(job(spark, awkward_dir), build_job_sql(job), awkward_dir)


def test_upsert_moves_listing_between_cities_without_rewriting_other_partitions(
    spark, tmp_path
):
    def make_listings(*rows):
        return clean(
            make_df(spark, "id STRING, city STRING, snapshot_date DATE", rows), LISTINGS
        )

    table = merges.current_listings(spark, str(tmp_path))
    table.merge(
        make_listings(("1", "a", JANUARY), ("2", "", JANUARY), ("3", "c", JANUARY))
    )
    (unaffected_partition,) = tmp_path.glob("current_listings/index/*/city=c")
    mtimes_before = get_file_mtimes(unaffected_partition)
    table.merge(make_listings(("1", "", FEBRUARY), (None, "", FEBRUARY)))
    assert_same_rows(
        merges.with_active_flag(table).select("id", "city", "first_seen", "active"),
        [
            ("1", "", JANUARY, True),
            ("2", "", JANUARY, False),
            ("3", "c", JANUARY, True),
        ],
    )
    assert get_file_mtimes(unaffected_partition) == mtimes_before
    assert_same_rows(
        table.log.read().filter("rows_without_id > 0"), [("", FEBRUARY, 2, 1)]
    )


def test_review_merge_writes_only_changes_and_breaks_ties_by_max_text(spark, tmp_path):
    table = merges.review_history(spark, str(tmp_path))
    batches = [
        (JANUARY, "a", "a"),
        (FEBRUARY, "a", "m"),
        (FEBRUARY, "a", "b"),
        (FEBRUARY, "a", "z"),
    ]
    for snapshot_date, *comments in batches:
        rows = [
            (str(review_id), comment, "a", snapshot_date)
            for review_id, comment in enumerate(comments)
        ]
        table.merge(
            clean(
                make_df(
                    spark,
                    "id STRING, comments STRING, city STRING, snapshot_date DATE",
                    rows,
                ),
                REVIEWS,
            )
        )
    assert_same_rows(
        table.versions.read().select("id", "comments"),
        [("0", "a"), ("1", "a"), ("1", "m"), ("1", "z")],
    )
    assert_same_rows(
        table.read().select("id", "comments", "last_seen"),
        [("0", "a", FEBRUARY), ("1", "z", FEBRUARY)],
    )


def test_merge_nights_shuffles_once_and_bounds_task_size(
    spark, tmp_path, monkeypatch, capsys
):
    table = merges.latest_nights(spark, str(tmp_path))
    written_dfs = []
    original_write = type(table).write
    monkeypatch.setattr(
        type(table),
        "write",
        lambda self, df: (written_dfs.append(df), original_write(self, df)),
    )
    single_listing_df = spark.range(6000).selectExpr(
        "'a' AS city",
        "'resort' AS listing_id",
        "date_add(DATE '2025-01-01', INT(id % 300)) AS calendar_date",
        "'true' AS available",
        "DOUBLE(id) AS price",
        "DATE '2025-01-01' AS snapshot_date",
    )
    merges.merge_nights(table, single_listing_df)
    written_dfs[0].explain()
    assert capsys.readouterr().out.count("Exchange") == 1

    merges.merge_nights(table, single_listing_df, nights_per_task=210)
    assert_same_rows(
        table.read().select("price"), [(float(price),) for price in range(300)]
    )
    file_row_counts = table.scan().groupBy("_metadata.file_path").count().collect()
    assert max(row["count"] for row in file_row_counts) <= 20

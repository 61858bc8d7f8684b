"""Storage effects of loading, publishing and registering tables: reruns, partition overwrites and restarts."""

from __future__ import annotations

import json

import pytest

from staymart import cli
from staymart.plans import ingest, publish
from staymart.plans import jobs as plans
from staymart.plans.end_to_end import SnapshotPipeline
from staymart.plans.reporting import ANALYSIS_NAMES, PRIMARY_METRIC_COLUMNS
from staymart.registry import JOBS
from staymart.schemas import CALENDAR, DATASETS, LISTINGS, REVIEWS
from staymart.sources import inputs, manifest, storage, tables
from staymart.sources.catalog import Database
from tests.builders import (
    FEBRUARY,
    JANUARY,
    make_delivery,
    get_file_mtimes,
    make_df,
    make_deliveries_df,
)
from tests.comparing import assert_same_rows, collect_rows

LISTING_FILE = b"id,room_type,neighbourhood_cleansed,host_id\n1,Whole,Beach,9\n"
CALENDAR_FILE = (
    b'listing_id,date,price\n1,2025-02-01,"$1,000.00"\n1,2025-02-02,$500.01\n'
)


def raw_reviews(spark, *rows):
    return make_df(spark, "id STRING, city STRING, snapshot_date DATE", rows)


def read_published_ids(spark, warehouse, dataset=REVIEWS):
    id_column = "listing_id" if dataset is CALENDAR else "id"
    return (
        tables.get_published_table(spark, str(warehouse), dataset)
        .read()
        .select("city", id_column)
    )


def test_republish_overwrites_only_matching_partitions(spark, tmp_path):
    publish.publish(
        raw_reviews(spark, ("1", "a", JANUARY), ("2", "b", JANUARY)),
        REVIEWS,
        str(tmp_path),
    )
    mtimes_before = get_file_mtimes(tmp_path / "reviews/city=b")
    publish.publish(raw_reviews(spark, ("3", "a", JANUARY)), REVIEWS, str(tmp_path))
    assert_same_rows(read_published_ids(spark, tmp_path), [("a", "3"), ("b", "2")])
    assert get_file_mtimes(tmp_path / "reviews/city=b") == mtimes_before
    assert (
        spark.read.parquet(f"{tmp_path}/reviews/city=b/snapshot_date={JANUARY}").columns
        == REVIEWS.columns
    )


def test_read_latest_snapshots_prunes_older_partitions(spark, tmp_path):
    reviews_df = raw_reviews(
        spark, ("1", "a", JANUARY), ("2", "a", FEBRUARY), ("3", "b", JANUARY)
    )
    latest_df = publish.read_latest_snapshots(
        publish.publish(reviews_df, REVIEWS, str(tmp_path))
    )
    assert_same_rows(latest_df.select("id"), [("2",), ("3",)])
    assert not [
        file
        for file in latest_df.inputFiles()
        if f"city=a/snapshot_date={JANUARY}" in file
    ]


def test_reload_overwrites_or_clears_affected_partitions(spark, tmp_path):
    initial_deliveries = [
        make_delivery(1, "a_2025-01-15_reviews-1.csv", b"id\n1\n2\n"),
        make_delivery(2, "a_2025-01-15_reviews-2.csv", b"id\n3\n"),
        make_delivery(3, "b_2025-01-15_reviews.csv", b"id\n4\n"),
        make_delivery(4, "c/%_2025-01-15_reviews.csv.gz", b"id\n5\n"),
    ]
    redeliveries = [
        make_delivery(0, "a_2025-01-15_reviews-1.csv", b"id\n6\n", hour=1),
        make_delivery(6, "c/%_2025-01-15_reviews.csv.gz", b"cut", hour=1, packed=True),
    ]
    ingest.ingest(make_deliveries_df(spark, *initial_deliveries), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "reviews/city=b")
    ingest.ingest(
        make_deliveries_df(spark, *initial_deliveries, *redeliveries), str(tmp_path)
    )
    assert_same_rows(
        read_published_ids(spark, tmp_path), [("a", "3"), ("a", "6"), ("b", "4")]
    )
    assert get_file_mtimes(tmp_path / "reviews/city=b") == mtimes_before
    unreadable_df = ingest.ledger(spark, str(tmp_path)).read().filter("NOT readable")
    assert collect_rows(unreadable_df.select("delivery_id", "run")) == [(6, 2)]

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    ingest.ingest(
        make_deliveries_df(spark, *initial_deliveries, *redeliveries), str(tmp_path)
    )
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_restart_keeps_committed_output_and_overwrites_uncommitted_output(
    spark, tmp_path
):
    deliveries_df = make_deliveries_df(
        spark,
        make_delivery(1, "a_2025-01-15_listings.csv", LISTING_FILE),
        make_delivery(2, "a_2025-01-15_calendar.csv", CALENDAR_FILE),
        make_delivery(3, "a_2025-01-15_reviews.csv", b"id\n7\n"),
    )
    with pytest.raises(KeyboardInterrupt), ingest.started_run(
        deliveries_df, str(tmp_path)
    ) as run:
        run.write(LISTINGS)
        run.record(LISTINGS)
        run.write(CALENDAR)
        raise KeyboardInterrupt
    committed_mtimes = get_file_mtimes(tmp_path / "listings")
    uncommitted_mtimes = get_file_mtimes(tmp_path / "calendar")

    ingest.ingest(deliveries_df, str(tmp_path))
    assert get_file_mtimes(tmp_path / "listings") == committed_mtimes
    assert (
        uncommitted_mtimes
        and get_file_mtimes(tmp_path / "calendar") != uncommitted_mtimes
    )
    assert [
        read_published_ids(spark, tmp_path, dataset).count() for dataset in DATASETS
    ] == [1, 2, 1]

    state_before_rerun = sorted(tmp_path.rglob("*")), get_file_mtimes(tmp_path)
    ingest.ingest(deliveries_df, str(tmp_path))
    assert (
        sorted(tmp_path.rglob("*")),
        get_file_mtimes(tmp_path),
    ) == state_before_rerun


def test_database_rebuild_preserves_files_and_discovers_all_partitions(spark, tmp_path):
    publish.publish(
        raw_reviews(spark, ("1", "a b", JANUARY), ("2", "007", FEBRUARY)),
        REVIEWS,
        str(tmp_path),
    )
    mtimes_before = get_file_mtimes(tmp_path)
    database = Database(spark, "rebuilt", str(tmp_path))
    for _ in range(2):
        database.rebuild()
        assert_same_rows(
            database.table(REVIEWS).select("id", "city"), [("1", "a b"), ("2", "007")]
        )
        assert database.table(CALENDAR).isEmpty()
    assert spark.sql("SHOW PARTITIONS rebuilt.reviews").count() == 2
    assert {table.tableType for table in spark.catalog.listTables("rebuilt")} == {
        "EXTERNAL"
    }
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_database_reset_raises_if_drop_would_lose_data(spark, tmp_path):
    spark.sql("CREATE DATABASE somebody_elses")
    with pytest.raises(ValueError, match="not created by"):
        Database(spark, "somebody_elses", str(tmp_path)).reset()
    database = Database(spark, "with_notes", str(tmp_path))
    database.reset()
    spark.range(1).write.saveAsTable("with_notes.notes")
    with pytest.raises(ValueError, match="notes"):
        database.reset()
    with pytest.raises(ValueError, match="valid"):
        Database(spark, "a; DROP", str(tmp_path))


def test_migration_fails_on_missing_rows(spark, tmp_path, monkeypatch):
    publish.export(
        raw_reviews(spark, ("1", "a", JANUARY), ("2", "a", JANUARY)),
        REVIEWS,
        f"{tmp_path}/csv",
    )
    original_write = tables.PartitionedTable.write
    monkeypatch.setattr(
        tables.PartitionedTable,
        "write",
        lambda table, df: original_write(table, df.filter("id = '1'")),
    )
    with pytest.raises(publish.MigrationError):
        publish.migrate(spark, f"{tmp_path}/csv", f"{tmp_path}/parquet", [REVIEWS])


def test_pipeline_is_idempotent_and_handles_corrupt_redelivery(spark, tmp_path):
    cities = [
        {
            "name": "a",
            "files": ["listings.csv", "calendar.csv.gz", "reviews.csv"],
            "base_url": "u",
        },
        {"name": "b"},
    ]
    january_manifest = manifest.from_settings(
        spark, {"snapshot": JANUARY, "cities": cities}
    )
    files = [
        make_delivery(1, "a_2025-01-15_listings.csv", LISTING_FILE),
        make_delivery(2, "a_2025-01-15_calendar.csv.gz", CALENDAR_FILE),
    ]
    pipeline = SnapshotPipeline(spark, str(tmp_path), "repeated_flow")
    pipeline.run(january_manifest, make_deliveries_df(spark, *files))
    assert (
        tmp_path / "raw/calendar/a_2025-01-15_calendar.csv"
    ).read_bytes() == CALENDAR_FILE
    assert collect_rows(pipeline.result("market_overview")) == [
        (1, 750.01, 500.01, 1000.0, 1, 1, 1)
    ]
    assert_same_rows(
        pipeline.file_report().groupBy("outcome").count(),
        [("loaded", 2), ("missing", 1)],
    )
    skipped_df = spark.read.parquet(f"{tmp_path}/raw/_reports/skipped_manifest_rows")
    assert collect_rows(skipped_df.select("name", "problem")) == [("b", "no_base_url")]

    mtimes_before_rerun = get_file_mtimes(tmp_path / "tables"), get_file_mtimes(
        tmp_path / "raw/calendar"
    )
    pipeline.run(
        january_manifest,
        make_deliveries_df(spark, *files),
        ["extract", "load", "register"],
    )
    assert (
        get_file_mtimes(tmp_path / "tables"),
        get_file_mtimes(tmp_path / "raw/calendar"),
    ) == mtimes_before_rerun

    files.append(
        make_delivery(3, "a_2025-01-15_calendar.csv.gz", b"cut", hour=1, packed=True)
    )
    pipeline.run(
        january_manifest, make_deliveries_df(spark, *files), ["extract", "load"]
    )
    assert read_published_ids(spark, tmp_path / "tables", CALENDAR).isEmpty()
    february_manifest = manifest.from_settings(
        spark, {"snapshot": FEBRUARY, "cities": cities}
    )
    pipeline.run(
        february_manifest, make_deliveries_df(spark, *files), ["extract", "load"]
    )
    assert read_published_ids(spark, tmp_path / "tables", CALENDAR).isEmpty()

    files.append(
        make_delivery(4, "a_2025-01-15_calendar.csv.gz", CALENDAR_FILE, hour=2)
    )
    pipeline.run(
        january_manifest, make_deliveries_df(spark, *files), ["extract", "load"]
    )
    assert read_published_ids(spark, tmp_path / "tables", CALENDAR).count() == 2


def test_run_all_analyses_matches_standalone_jobs(spark, awkward_dir, tmp_path):
    metrics_df = plans.run_all_analyses(spark, awkward_dir, str(tmp_path))
    expected = []
    for name in ANALYSIS_NAMES:
        standalone_df = JOBS[name](spark, awkward_dir)
        rows, stored_df = collect_rows(standalone_df), spark.read.parquet(
            f"{tmp_path}/results/{name}"
        )
        assert_same_rows(
            stored_df.orderBy("row_order").drop("row_order"), rows, ordered=True
        )
        metric_index = next(
            standalone_df.columns.index(column)
            for column in PRIMARY_METRIC_COLUMNS
            if column in standalone_df.columns
        )
        expected += [
            (name, position, float(row[metric_index]))
            for position, row in enumerate(rows, 1)
        ]
    assert_same_rows(metrics_df, expected)


def test_cli_processes_landing_directory_end_to_end(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for file in (
        make_delivery(1, "a b_2025-01-15_listings.csv.gz", LISTING_FILE),
        make_delivery(2, "a b_2025-01-15_calendar.csv", CALENDAR_FILE),
    ):
        (tmp_path / "landing" / file["file_name"]).write_bytes(file["content"])
    city = {
        "name": "a b",
        "files": ["listings.csv.gz", "calendar.csv"],
        "base_url": "https://a.example",
    }
    (tmp_path / "cities.json").write_text(
        json.dumps({"snapshot": "2025-01-15", "cities": [city]})
    )
    cli.main(
        [
            "snapshots",
            f"{tmp_path}/out",
            "--manifest",
            f"{tmp_path}/cities.json",
            "--landing",
            f"{tmp_path}/landing",
        ]
    )
    result_df = SnapshotPipeline(spark, f"{tmp_path}/out").result(
        "price_by_room_and_neighbourhood"
    )
    assert collect_rows(result_df) == [("Whole", "Beach", 750.01, 1)]


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    cli.main(
        ["run", "most_active_reviewers", awkward_dir, "--save", f"{tmp_path}/saved"]
    )
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 5
    with pytest.raises(SystemExit):
        cli.main(["snapshots", str(tmp_path)])


def test_scratch_paths_are_unique_and_under_checkpoint_directory(spark):
    first_path, second_path = (
        storage.new_scratch_path(spark, "label") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cli_migrates_csv_tables_without_changing_values(spark, awkward_dir, tmp_path):
    csv_tables = {
        dataset: publish.export(raw_df, dataset, f"{tmp_path}/csv")
        for dataset, raw_df in inputs.read_raw_tables(spark, awkward_dir).items()
    }
    cli.main(["migrate", f"{tmp_path}/csv", f"{tmp_path}/parquet"])
    for dataset, csv_table in csv_tables.items():
        assert_same_rows(
            tables.get_published_table(spark, f"{tmp_path}/parquet", dataset).read(),
            collect_rows(csv_table.read()),
        )

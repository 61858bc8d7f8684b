"""Corrupt, empty and unusually named files across all pipelines. The corrupt files here are synthetic test data."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from staymart.plans import ingest, publish
from staymart.plans import jobs as plans
from staymart.plans.end_to_end import SnapshotPipeline
from staymart.schemas import CALENDAR, REVIEWS
from staymart.sources import deliveries, manifest, raw_zone, tables
from staymart.sources import jobs as sources
from staymart.sources.csv_tables import CsvTable
from staymart.streaming.file_ingest import StreamingWarehouse
from tests import brute_force
from tests.builders import (
    JANUARY,
    make_delivery,
    make_df,
    make_deliveries_df,
    read_rows,
    write_data_dir,
)
from tests.comparing import assert_same_rows, collect_rows

FILE_NAME = "a_2025-01-15_calendar.csv"
CALENDAR_RECORD = b"1,2025-02-01,$5\n"
UNCLOSED_QUOTE_CSV = (
    b'listing_id,date,price\n1,2025-02-01,"$1,000\n' + CALENDAR_RECORD * 1001
)


def make_manifest(spark, *files: str):
    city = {"name": "a", "files": files, "base_url": "u"}
    return manifest.from_settings(spark, {"snapshot": JANUARY, "cities": [city]})


def by_ingest(spark, files, folder):
    ingest.ingest(files, folder)
    return tables.get_published_table(
        spark, folder, CALENDAR
    ), ingest.get_file_outcomes(files, folder)


def by_transform(spark, files, folder):
    return CsvTable(spark, f"{folder}/calendar", CALENDAR), publish.transform_files(
        files, folder
    )


def by_stream(spark, files, folder):
    warehouse = StreamingWarehouse(spark, folder)
    warehouse.load_batch(files, 0)
    return warehouse.table(CALENDAR), warehouse.ledger.read()


def by_snapshot_flow(spark, files, folder):
    pipeline = SnapshotPipeline(spark, folder)
    pipeline.run(make_manifest(spark, "calendar.csv"), files, ["extract", "load"])
    return (
        tables.get_published_table(spark, f"{folder}/tables", CALENDAR),
        pipeline.file_report(),
    )


@pytest.mark.parametrize("load", [by_ingest, by_transform, by_stream, by_snapshot_flow])
def test_every_pipeline_repairs_and_reports_unclosed_quote(spark, tmp_path, load):
    table, report_df = load(
        spark,
        make_deliveries_df(spark, make_delivery(1, FILE_NAME, UNCLOSED_QUOTE_CSV)),
        str(tmp_path),
    )
    assert_same_rows(table.read().groupBy("price").count(), [(1000.0, 1), (5.0, 1001)])
    assert collect_rows(report_df.select("file_name", "salvaged_records")) == [
        (FILE_NAME, 1)
    ]


@pytest.mark.parametrize("load", [by_ingest, by_transform, by_stream])
def test_city_name_too_long_for_partition_path_fails_only_its_file(
    spark, tmp_path, load
):
    deliveries_df = make_deliveries_df(
        spark,
        make_delivery(1, FILE_NAME, b"listing_id\n1\n"),
        make_delivery(2, "é" * 150 + FILE_NAME, b"listing_id\n2\n"),
    )
    table, report_df = load(spark, deliveries_df, str(tmp_path))
    assert collect_rows(table.read().select("listing_id")) == [("1",)]
    assert_same_rows(
        report_df.select("delivery_id", "status"), [(1, "ok"), (2, "unreadable")]
    )


def test_corrupt_redelivery_empties_processed_partition(spark, tmp_path):
    first_delivery = make_delivery(1, f"{FILE_NAME}.gz", UNCLOSED_QUOTE_CSV)
    publish.transform_files(make_deliveries_df(spark, first_delivery), str(tmp_path))
    deliveries_df = make_deliveries_df(
        spark,
        first_delivery,
        make_delivery(2, f"{FILE_NAME}.gz", b"cut", hour=1, packed=True),
    )
    table, report_df = by_transform(spark, deliveries_df, str(tmp_path))
    assert table.read().isEmpty() and report_df.first().status == "unreadable"


def test_emptied_landing_file_clears_its_published_rows(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    pipeline = SnapshotPipeline(spark, f"{tmp_path}/out")
    for content, row_count, outcome in (
        (UNCLOSED_QUOTE_CSV, 1002, "loaded"),
        (b"", 0, "unreadable"),
    ):
        (tmp_path / "landing" / FILE_NAME).write_bytes(content)
        deliveries_df = deliveries.scan_folder(spark, f"{tmp_path}/landing")
        pipeline.run(
            make_manifest(spark, "calendar.csv"), deliveries_df, ["extract", "load"]
        )
        assert (
            tables.get_published_table(spark, f"{tmp_path}/out/tables", CALENDAR)
            .read()
            .count()
            == row_count
        )
        assert collect_rows(pipeline.file_report().select("file_name", "outcome")) == [
            (FILE_NAME, outcome)
        ]


def test_long_file_names_are_loaded_and_not_extracted_again_on_rerun(
    spark, tmp_path, monkeypatch
):
    items = [
        f"{'é' * 150}{index}{'x' * 99} [calendar] 100% 10:30 {'y' * 5000}.csv.gz"
        for index in range(2)
    ]
    files = [
        make_delivery(index, f"a_2025-01-15_{item}", b"listing_id\n1\n")
        for index, item in enumerate(items)
    ]
    pipeline = SnapshotPipeline(spark, str(tmp_path))
    pipeline.run(
        make_manifest(spark, *items),
        make_deliveries_df(spark, *files),
        ["extract", "load"],
    )
    assert (
        tables.get_published_table(spark, f"{tmp_path}/tables", CALENDAR).read().count()
        == 2
    )

    monkeypatch.setattr(
        raw_zone, "extract_files", lambda batches: (1 / 0 for _ in batches)
    )
    pipeline.extract(make_manifest(spark, *items), make_deliveries_df(spark, *files))
    assert_same_rows(
        pipeline.file_report(), [(file["file_name"], "loaded", 0) for file in files]
    )


def test_empty_city_name_round_trips(spark, tmp_path):
    reviews_df = make_df(
        spark,
        "id STRING, city STRING, snapshot_date DATE",
        [("1", "", JANUARY), ("2", "a", JANUARY)],
    )
    latest_df = publish.read_latest_snapshots(
        publish.publish(reviews_df, REVIEWS, str(tmp_path), by_snapshot=True)
    )
    assert_same_rows(latest_df.select("id", "city"), [("1", ""), ("2", "a")])


def test_backlog_is_ingested_in_bounded_runs(spark, tmp_path):
    deliveries_df = make_deliveries_df(
        spark,
        *(
            make_delivery(index, f"{index}{FILE_NAME}", b"listing_id\n1\n")
            for index in range(3)
        ),
    )
    ingest.ingest(deliveries_df, str(tmp_path), units_per_run=2)
    assert_same_rows(
        ingest.ledger(spark, str(tmp_path)).read().groupBy("run").count(),
        [(1, 2), (2, 1)],
    )
    assert (
        tables.get_published_table(spark, str(tmp_path), CALENDAR).read().count() == 3
    )


def test_backlog_ingest_is_interrupted_only_after_all_listings_are_loaded(
    spark, tmp_path, monkeypatch
):
    original_started_run = ingest.started_run
    original_write = ingest.Run.write
    written_partitions = []

    def spy_write(run, dataset):
        written_partitions.extend(
            partition[:2] for partition in run.units if partition[0] == dataset.name
        )
        original_write(run, dataset)

    monkeypatch.setattr(
        ingest,
        "started_run",
        lambda *args, **kwargs: original_started_run(
            *args, **kwargs | {"units_per_run": 2}
        ),
    )
    monkeypatch.setattr(ingest.Run, "write", spy_write)
    listings, calendar = (
        [(dataset, city) for city in "abc"] for dataset in ("listings", "calendar")
    )
    files = [
        make_delivery(
            index, f"{city}_2025-01-15_{dataset}.csv", b"id,listing_id\n1,1\n"
        )
        for index, (dataset, city) in enumerate(listings + calendar)
    ]
    result_df = plans.resume_interrupted_ingest(
        spark, write_data_dir(tmp_path, landed_files=files)
    )
    expected = [
        (*partition, JANUARY, run, 1, 1)
        for run, partitions in ((1, listings), (2, calendar))
        for partition in partitions
    ]
    assert_same_rows(result_df, expected)
    assert sorted(written_partitions) == sorted(listings + calendar[:2] + calendar)


def test_merge_feeds_handles_overlapping_delivery_ids(spark):
    first_feed = [
        make_delivery(1, "tie", b"1"),
        make_delivery(2, "later", b"1", hour=1),
        make_delivery(3, "own", b"1"),
    ]
    second_feed = [
        make_delivery(1, "tie", b"2"),
        make_delivery(2, "later", b"2"),
        make_delivery(3, "other", b"2"),
    ]
    merged_df = deliveries.merge_feeds(
        make_deliveries_df(spark, *first_feed), make_deliveries_df(spark, *second_feed)
    )
    result_df = deliveries.with_content(
        deliveries.get_latest(merged_df), merged_df
    ).select("file_name", "content")
    assert_same_rows(
        result_df, [("tie", b"2"), ("later", b"1"), ("own", b"1"), ("other", b"2")]
    )


def test_all_recovered_sample_records_are_published(spark, sample_dir):
    all_deliveries = read_rows(sample_dir, "landed_files") + read_rows(
        sample_dir, "damaged_files"
    )
    recovered_by_file = defaultdict(list)
    for row in sources.recover_misquoted_files(spark, sample_dir).toArrow().to_pylist():
        column_kinds, cells = brute_force.DATASETS_BY_NAME[
            row["dataset"]
        ].cells, json.loads(row["cells"])
        values = {
            name: brute_force.clean_cell(cells.get(name), kind)
            for name, kind in column_kinds.items()
        }
        recovered_by_file[row["file_name"]].append((row["salvaged"], values))
    files_by_partition = defaultdict(list)
    for file in brute_force.parse_deliveries(all_deliveries):
        if file.status in ("ok", "unreadable"):
            files_by_partition[file.unit].append(file)

    expected = []
    for partition, files in files_by_partition.items():
        salvaged_counts = [
            sum(is_salvaged for is_salvaged, _ in recovered_by_file[file.name])
            for file in files
        ]
        rows = [values for file in files for _, values in recovered_by_file[file.name]]
        prices = [row["price"] for row in rows if row.get("price") is not None]
        expected.append(
            (
                *(
                    *partition,
                    len(files),
                    sum(file.status == "unreadable" for file in files),
                ),
                *(sum(map(bool, salvaged_counts)), sum(salvaged_counts), len(rows)),
                len(
                    {
                        row[brute_force.DATASETS_BY_NAME[partition[0]].listing_column]
                        for row in rows
                    }
                    - {None}
                ),
                sum(value is None for row in rows for value in row.values()),
                sum(
                    len(row.get("description") or row.get("comments") or "")
                    for row in rows
                ),
                sum(prices) if prices else None,
            )
        )
    assert sum(row[6] for row in expected) > 100
    assert_same_rows(plans.ingest_with_salvage(spark, sample_dir), expected)

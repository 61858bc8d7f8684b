"""Compare the landed-file jobs with a reference implementation built on Python's gzip and csv modules."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from staymart.plans import jobs as plans
from staymart.quality import jobs as quality
from staymart.schemas import CALENDAR, DATASETS, LISTINGS, REVIEWS, Kind
from staymart.sources import jobs as sources
from staymart.sources.csv_tables import CsvTable
from staymart.streaming import jobs as streaming
from tests import brute_force
from tests.builders import read_rows
from tests.comparing import assert_same_rows


@pytest.fixture(scope="session")
def current(data_dir):
    return brute_force.parse_deliveries(read_rows(data_dir, "landed_files"))


@pytest.fixture(scope="session")
def readable(current):
    return [file for file in current if file.status == "ok"]


@pytest.fixture(scope="session")
def requests(data_dir):
    return brute_force.expected_requests(read_rows(data_dir, "city_manifest"))


@pytest.fixture(scope="session")
def requested(current, requests):
    requested_names = {name for name, _, _ in requests}
    return [file for file in current if file.name in requested_names]


def count_rows_per_partition(files) -> Counter:
    return Counter(file.unit for file in files for _ in file.records or ())


@pytest.mark.parametrize(
    "job, dataset",
    [
        (plans.ingest_listing_files, LISTINGS),
        (plans.ingest_calendar_files, CALENDAR),
        (plans.ingest_review_files, REVIEWS),
    ],
)
def test_ingest_cleans_and_publishes_every_record(
    spark, data_dir, current, job, dataset
):
    assert_same_rows(
        job(spark, data_dir).drop("processed_date"),
        brute_force.expected_table_rows(current, dataset),
    )


def test_ingest_all_files_reports_row_count_per_partition(spark, data_dir, current):
    expected = [
        (*partition, row_count)
        for partition, row_count in count_rows_per_partition(current).items()
    ]
    assert_same_rows(plans.ingest_all_files(spark, data_dir), expected)


def test_transform_writes_cleaned_csv_and_reports_status_per_file(
    spark, data_dir, current, tmp_path
):
    expected = [
        (
            file.name,
            file.delivery_id,
            file.city,
            file.snapshot,
            file.dataset,
            file.status,
            row_count,
        )
        for file in current
        for row_count in [len(file.records) if file.status == "ok" else None]
    ]
    assert_same_rows(
        plans.transform_landed_files(spark, data_dir, str(tmp_path)), expected
    )
    for dataset in DATASETS:
        written_df = (
            CsvTable(spark, f"{tmp_path}/{dataset.name}", dataset)
            .read()
            .drop("processed_date")
        )
        assert_same_rows(written_df, brute_force.expected_table_rows(current, dataset))


def test_extract_decompresses_files_listed_in_manifest(
    spark, data_dir, requests, requested, tmp_path
):
    outcomes = {
        file.name: (
            ("corrupt", file.delivery_id, None)
            if file.content is None
            else ("ok", file.delivery_id, len(file.content))
        )
        for file in requested
    }
    expected = [
        (*request, *outcomes.get(request[0], ("missing", None, None)))
        for request in requests
    ]
    assert_same_rows(
        plans.extract_manifest_files(spark, data_dir, str(tmp_path)), expected
    )
    extracted_contents = [
        path.read_bytes() for path in tmp_path.glob("[!_]*/**/*") if path.is_file()
    ]
    assert sorted(extracted_contents) == sorted(
        file.content for file in requested if file.content is not None
    )


def test_scan_raw_folders_counts_every_extracted_record(spark, data_dir, requested):
    result_df = (
        plans.scan_raw_folders(spark, data_dir)
        .filter("status = 'ok'")
        .select("dataset", "records")
    )
    assert_same_rows(
        result_df,
        [
            (file.dataset, len(file.records))
            for file in requested
            if file.status == "ok"
        ],
    )


def test_end_to_end_summary_matches_requested_files(spark, data_dir, requested):
    listings, calendar, reviews = (
        brute_force.expected_table_rows(requested, dataset) for dataset in DATASETS
    )
    listing_prices = [
        (dict(zip(LISTINGS.cells, listing)), Decimal(repr(night[3])))
        for listing in listings
        for night in calendar
        if listing[0] is not None and listing[0] == night[0] and night[3] is not None
    ]
    prices = [price for _, price in listing_prices]
    price_stats = [
        float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in (sum(prices) / len(prices), min(prices), max(prices))
    ]
    listing_count, *distinct_counts = (
        len({listing[column] for listing, _ in listing_prices} - {None})
        for column in ("id", "room_type", "neighbourhood_cleansed", "host_id")
    )
    expected = (
        len(listings),
        len(calendar),
        len(reviews),
        listing_count,
        *price_stats,
        *distinct_counts,
    )
    assert_same_rows(plans.run_snapshots_end_to_end(spark, data_dir), [expected])


def test_reload_reports_row_counts_before_and_after(spark, data_dir, current):
    deliveries = read_rows(data_dir, "landed_files")
    delivery_counts = Counter(delivery["file_name"] for delivery in deliveries)
    counts_before = count_rows_per_partition(
        brute_force.parse_deliveries(deliveries, earliest=True)
    )
    counts_after = count_rows_per_partition(current)
    data_files = [file for file in current if file.status in ("ok", "unreadable")]
    reloaded_partitions = {
        file.unit for file in data_files if delivery_counts[file.name] > 1
    }
    expected = [
        (
            *partition,
            partition in reloaded_partitions,
            counts_before[partition],
            counts_after[partition],
        )
        for partition in {file.unit for file in data_files}
    ]
    assert_same_rows(plans.reload_redelivered_files(spark, data_dir), expected)


def test_resumed_ingest_loads_remaining_partitions(spark, data_dir, readable):
    row_counts = count_rows_per_partition(readable)
    file_counts = Counter(file.unit for file in readable)
    expected = [
        (
            *partition,
            1 if partition[0] == "listings" else 2,
            file_counts[partition],
            row_counts[partition],
        )
        for partition in file_counts
    ]
    assert_same_rows(plans.resume_interrupted_ingest(spark, data_dir), expected)


def test_streaming_ingest_reports_counts_per_file(spark, data_dir, readable):
    expected = [
        (
            file.name,
            *file.unit,
            file.delivery_id,
            len(file.records),
            len({row[0] for row in file.clean_rows()} - {None}),
        )
        for file in readable
        if file.records
    ]
    assert_same_rows(streaming.stream_file_ingest(spark, data_dir), expected)


def test_raw_record_fields_are_mapped_by_header(spark, data_dir, readable):
    expected_reviews = [
        (file.name, *row)
        for file in readable
        if file.dataset == "reviews"
        for row in file.raw_rows()
    ]
    assert_same_rows(sources.raw_review_records(spark, data_dir), expected_reviews)
    expected_calendar = [
        (file.name, *row, len(record) != len(file.header))
        for file in readable
        if file.dataset == "calendar"
        for row, record in zip(file.raw_rows(), file.records)
    ]
    assert_same_rows(sources.raw_calendar_records(spark, data_dir), expected_calendar)


def test_reports_decompressed_sizes_and_invalid_bytes(spark, data_dir, readable):
    def decode_body(file) -> str:
        return (
            file.content.decode(errors="ignore").lstrip("\ufeff\r\n").partition("\n")[2]
        )

    expected_sizes = [
        (file.name, file.name.endswith(".gz"), len(decode_body(file).encode()))
        for file in readable
    ]
    assert_same_rows(sources.unpacked_text_sizes(spark, data_dir), expected_sizes)
    expected_invalid = [
        (file.name, file.invalid_bytes, len(file.records))
        for file in readable
        if file.invalid_bytes
    ]
    assert_same_rows(
        sources.files_with_invalid_bytes(spark, data_dir), expected_invalid
    )


def test_defect_report_counts_ragged_records(spark, data_dir, readable):
    expected = []
    for file in readable:
        column_count, field_counts = len(file.header), [
            len(record) for record in file.records
        ]
        short_count = sum(count < column_count for count in field_counts)
        long_count = sum(count > column_count for count in field_counts)
        expected.append(
            (
                file.name,
                column_count,
                len(field_counts),
                short_count,
                long_count,
                file.invalid_bytes,
            )
        )
    assert_same_rows(quality.csv_defect_report(spark, data_dir), expected)


def test_header_drift_lists_absent_extra_and_moved_columns(spark, data_dir, readable):
    expected = []
    for file in readable:
        schema_columns = list(brute_force.DATASETS_BY_NAME[file.dataset].cells)
        for column in {*schema_columns, *file.header}:
            expected_pos, actual_pos = (
                names.index(column) + 1 if column in names else None
                for names in (schema_columns, file.header)
            )
            if expected_pos != actual_pos:
                change = (
                    "moved"
                    if expected_pos and actual_pos
                    else "absent" if expected_pos else "extra"
                )
                expected.append(
                    (file.name, column, file.dataset, change, expected_pos, actual_pos)
                )
    assert_same_rows(quality.header_drift_report(spark, data_dir), expected)


def test_ragged_records_are_rejoined_then_truncated_or_padded(
    spark, data_dir, readable
):
    def rejoin_quoted_fields(fields: list[str]) -> list[str]:
        if not fields:
            return []
        closing_indices = [
            index
            for index, field in enumerate(fields)
            if field[-1:] == '"' and field[-2:] != '""'
        ]
        span = (
            min(closing_indices, default=len(fields)) + 1
            if fields[0][:1] == '"' != fields[0][-1:]
            else 1
        )
        return [",".join(fields[:span]), *rejoin_quoted_fields(fields[span:])]

    expected = []
    for file in readable:
        for record_number, record in enumerate(file.records, 1):
            if len(record) != len(file.header):
                values = dict(enumerate(rejoin_quoted_fields(record), 1))
                for position, column in enumerate(file.header, 1):
                    value = brute_force.clean_cell(values.get(position), Kind.TEXT)
                    expected.append(
                        (
                            file.name,
                            record_number,
                            position,
                            column,
                            value,
                            len(values) < len(record),
                        )
                    )
    assert_same_rows(sources.repair_ragged_records(spark, data_dir), expected)

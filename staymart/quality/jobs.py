"""Data quality jobs that run on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.operators.combine import union_dataset_reports
from staymart.operators.nights import LISTING_CALENDAR_KEY
from staymart.quality import files, keys, values, volumes
from staymart.schemas import DATASETS, Dataset
from staymart.session import run_concurrently
from staymart.sources import csv_files, deliveries, inputs, storage


def csv_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed records and invalid bytes in each landed file."""
    return files.csv_defect_report(
        csv_files.read_valid_blocks(inputs.table(spark, data_dir, "landed_files"))
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between landed file headers and the declared columns."""
    landed_files = inputs.table(spark, data_dir, "landed_files")
    return files.header_drift_report(
        csv_files.unpack(
            deliveries.get_latest(landed_files), landed_files, headers_only=True
        )
    )


def snapshot_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots with a missing dataset or a large row count change from the previous snapshot."""
    return volumes.snapshot_volume_check(inputs.read_raw_tables(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per raw column and snapshot."""
    return union_dataset_reports(
        inputs.read_raw_tables(spark, data_dir), values.missing_value_profile
    )


def quarantine_unparsed_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy rows with an unparseable number, price or date to quarantine tables and count those values."""
    output_folder = storage.resolve_output_folder(spark, output_dir, "quality")

    def quarantine_rejected_rows(dataset: Dataset) -> tuple[Dataset, DataFrame]:
        rejected = values.find_rejected_rows(
            inputs.raw(spark, data_dir, dataset), dataset
        )
        return dataset, storage.write_and_read(
            rejected, f"{output_folder}/quarantine/{dataset.name}"
        )

    return union_dataset_reports(
        dict(run_concurrently(spark, quarantine_rejected_rows, DATASETS)),
        values.rejected_values,
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys per dataset and snapshot."""
    cleaned_tables = {
        dataset: inputs.cleaned(spark, data_dir, dataset) for dataset in DATASETS
    }
    return union_dataset_reports(cleaned_tables, keys.duplicate_key_audit)


def orphan_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing IDs with no listing row, no calendar rows or no positive price in their snapshot."""
    return keys.orphan_listing_audit(
        inputs.listings(spark, data_dir),
        inputs.read_calendar_counts(spark, data_dir, *LISTING_CALENDAR_KEY, "price"),
        inputs.read_review_counts(spark, data_dir, *LISTING_CALENDAR_KEY),
    )


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing's declared review count with the reviews table."""
    return keys.review_count_reconciliation(
        inputs.listings(spark, data_dir, "number_of_reviews"),
        inputs.reviews(spark, data_dir, *LISTING_CALENDAR_KEY, "id"),
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges within each listing's calendar."""
    return keys.calendar_gaps(
        inputs.read_calendar_months(spark, data_dir, *LISTING_CALENDAR_KEY)
    )

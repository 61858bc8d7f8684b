"""Jobs that inspect a data folder's manifest and landed files without publishing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.functions import csv_text, file_names
from staymart.functions.expressions import named_columns
from staymart.schemas import CALENDAR, REVIEWS, SNAPSHOT_KEY, Dataset
from staymart.sources import (
    csv_files,
    csv_repair,
    deliveries,
    inputs,
    manifest,
    storage,
)


def requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files requested by the manifest, with their source URL and dataset."""
    return manifest.build_requests(inputs.table(spark, data_dir, "city_manifest"))


def route_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivery with its city, snapshot date, dataset, size and ``is_current`` flag."""
    return deliveries.build_inventory(inputs.table(spark, data_dir, "landed_files"))


def files_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct file names and deliveries per dataset. Malformed names have a null dataset."""
    files = deliveries.with_file_name_metadata(
        inputs.table(spark, data_dir, "landed_files")
    )
    return files.groupBy("dataset").agg(
        *named_columns(files="count(DISTINCT file_name)", deliveries="count(*)")
    )


def file_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target partition (city and snapshot date) for each well-formed file name."""
    names = inputs.table(spark, data_dir, "landed_files").select("file_name").distinct()
    return (
        deliveries.with_file_name_metadata(names)
        .filter("city IS NOT NULL")
        .select("file_name", *SNAPSHOT_KEY)
    )


def unpacked_text_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncompressed text size in bytes of each readable data file, excluding the header."""
    return (
        _blocks(spark, data_dir)
        .groupBy(
            "file_name", *named_columns(compressed=file_names.is_archive("file_name"))
        )
        .agg(*named_columns(text_bytes="sum(octet_length(text))"))
    )


def raw_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed review files into columns without cleaning the values."""
    records = csv_files.raw_rows(_blocks(spark, data_dir, REVIEWS), REVIEWS)
    return records.select("file_name", *REVIEWS.cells)


def raw_calendar_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of the landed calendar files, flagging those that were truncated or padded."""
    records = csv_files.raw_rows(_blocks(spark, data_dir, CALENDAR), CALENDAR)
    return records.select("file_name", *CALENDAR.cells, "ragged")


def files_with_invalid_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files containing invalid UTF-8, with counts of bytes dropped and records read."""
    return (
        _blocks(spark, data_dir)
        .groupBy("file_name")
        .agg(
            *named_columns(
                invalid_bytes="sum(invalid_bytes)",
                records=f"sum(size({csv_text.records('text')}))",
            )
        )
        .filter("invalid_bytes > 0")
    )


def repair_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired values of every record that has too few or too many fields."""
    return csv_repair.repair_ragged_records(
        storage.materialized(_blocks(spark, data_dir), "blocks")
    )


def recover_misquoted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the landed and damaged feeds, repairing and flagging those with malformed quoting."""
    blocks = csv_files.read_valid_blocks(inputs.read_all_deliveries(spark, data_dir))
    return csv_files.map_records_to_header(storage.materialized(blocks, "blocks"))


def _blocks(
    spark: SparkSession, data_dir: str, dataset: Dataset | None = None
) -> DataFrame:
    return csv_files.read_valid_blocks(
        inputs.table(spark, data_dir, "landed_files"), dataset
    )

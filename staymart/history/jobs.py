"""Jobs that build history tables and reports from the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.history import changes, merges
from staymart.operators.nights import LISTING_CALENDAR_KEY
from staymart.schemas import CALENDAR, LISTINGS, REVIEWS, SNAPSHOT_KEY
from staymart.sources import inputs, storage, tables


def upsert_current_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each snapshot into the current listings table and return the latest version of each listing."""
    table = merges.current_listings(
        spark, storage.resolve_output_folder(spark, output_dir, "history")
    )
    for snapshot in inputs.snapshots(
        spark, data_dir, LISTINGS, merges.MERGED_COLUMNS[LISTINGS]
    ):
        table.merge(snapshot)
    attribute_columns = (
        "name",
        "host_id",
        "neighbourhood_cleansed",
        "room_type",
        "price",
    )
    return merges.with_active_flag(table).select(
        "id", "city", *attribute_columns, "first_seen", "last_seen", "active"
    )


def merge_review_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each snapshot into the review history table and return one row per review."""
    table = merges.review_history(
        spark, storage.resolve_output_folder(spark, output_dir, "history")
    )
    for snapshot in inputs.snapshots(
        spark, data_dir, REVIEWS, merges.MERGED_COLUMNS[REVIEWS]
    ):
        table.merge(snapshot)
    attribute_columns = (
        "listing_id",
        "review_date",
        "reviewer_id",
        "reviewer_name",
        "comments",
    )
    return table.read().select(
        "id", *attribute_columns, "city", "first_seen", "last_seen"
    )


def merge_latest_nights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each snapshot into the latest nights table and return the last known state of each night."""
    table = merges.latest_nights(
        spark, storage.resolve_output_folder(spark, output_dir, "history")
    )
    for snapshot in inputs.snapshots(
        spark, data_dir, CALENDAR, merges.MERGED_COLUMNS[CALENDAR]
    ):
        merges.merge_nights(table, snapshot)
    return table.read().drop("stay_year")


def listing_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each listing's price, room type and host."""
    versions = changes.listing_change_history(
        inputs.listings(spark, data_dir, *changes.TRACKED_COLUMNS)
    )
    folder = storage.resolve_output_folder(spark, output_dir, "history")
    return tables.write_and_read_partitioned(
        versions, f"{folder}/listing_versions", ["city"]
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, new, returning and removed listings per snapshot."""
    return changes.listing_churn(inputs.listings(spark, data_dir))


def snapshot_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's supply, price and availability across snapshots."""
    calendar = inputs.read_calendar_counts(
        spark, data_dir, *LISTING_CALENDAR_KEY, "available", "price"
    )
    return changes.snapshot_market_trend(
        inputs.listings(spark, data_dir, "host_id"), calendar
    )


def booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bookings and cancellations between snapshots, by stay month."""
    return changes.booking_pickup(
        inputs.read_calendar_months(spark, data_dir, *LISTING_CALENDAR_KEY, "available")
    )


def night_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price changes for unsold nights between consecutive snapshots."""
    return changes.night_repricing(
        inputs.read_calendar_months(
            spark, data_dir, *LISTING_CALENDAR_KEY, "available", "price"
        )
    )


def late_and_withdrawn_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that each snapshot adds to or removes from previously reported months."""
    return changes.late_and_withdrawn_reviews(
        inputs.reviews(spark, data_dir, *SNAPSHOT_KEY, "id", "review_date")
    )

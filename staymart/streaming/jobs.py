"""Streaming jobs that process all available input in a data directory and then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.expressions import named_columns
from staymart.operators.combine import stacked
from staymart.schemas import DATASETS, SNAPSHOT_KEY
from staymart.sources import inputs, storage
from staymart.streaming import reports
from staymart.streaming.file_ingest import StreamingWarehouse


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deliveries as they arrive, and count the published rows and listings per file."""
    warehouse = StreamingWarehouse(
        spark, storage.resolve_output_folder(spark, output_dir, "live-warehouse")
    )
    warehouse.follow(
        inputs.read_stream(spark, data_dir, "landed_files")
    ).awaitTermination()
    delivery_counts = stacked(
        warehouse.delivered_rows(dataset)
        .read()
        .groupBy("delivery_id")
        .agg(
            *named_columns(
                row_count="count(*)",
                listings=f"count(DISTINCT {dataset.listing_column})",
            )
        )
        for dataset in DATASETS
    )
    file_stats = delivery_counts.join(warehouse.ledger.read(), "delivery_id")
    return file_stats.select(
        "file_name", "dataset", *SNAPSHOT_KEY, "delivery_id", "row_count", "listings"
    )


def stream_daily_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate availability per city, snapshot and date from the calendar stream."""
    folder = (
        f"{storage.resolve_output_folder(spark, output_dir, 'live')}/daily_availability"
    )
    reports.start_daily_availability_stream(
        inputs.read_stream(spark, data_dir, "raw_calendar"), folder
    ).awaitTermination()
    return reports.DAILY_AVAILABILITY.read(spark, folder)


def stream_monthly_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count reviews per city and month, deduplicating those repeated across snapshots."""
    folder = (
        f"{storage.resolve_output_folder(spark, output_dir, 'live')}/monthly_reviews"
    )
    reports.start_monthly_reviews_stream(
        inputs.read_stream(spark, data_dir, "raw_reviews"), folder
    ).awaitTermination()
    return reports.MONTHLY_REVIEWS.read(spark, folder)


def stream_neighbourhood_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate nightly prices per neighbourhood and room type from the calendar stream."""
    folder = f"{storage.resolve_output_folder(spark, output_dir, 'live')}/neighbourhood_prices"
    calendar = inputs.read_stream(spark, data_dir, "raw_calendar")
    listings = inputs.listings(spark, data_dir, "neighbourhood_cleansed", "room_type")
    reports.start_neighbourhood_prices_stream(
        calendar, listings, folder
    ).awaitTermination()
    return reports.NEIGHBOURHOOD_PRICES.read(spark, folder)


def stream_listing_price_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally track advertised price changes, handling snapshots that arrive out of order."""
    folder = f"{storage.resolve_output_folder(spark, output_dir, 'live')}/price_changes"
    reports.start_price_changes_stream(
        inputs.read_stream(spark, data_dir, "raw_listings"), folder
    ).awaitTermination()
    return reports.PRICE_CHANGES.read(spark, folder).drop("bucket")

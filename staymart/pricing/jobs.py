"""Pricing report jobs that run on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.operators.nights import LISTING_CALENDAR_KEY
from staymart.pricing import comparisons, index, nearby, outliers
from staymart.schemas import CALENDAR, SNAPSHOT_KEY
from staymart.sources import inputs, storage


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor: float = 4.0,
) -> DataFrame:
    """Copy calendar rows with outlier prices to a quarantine table and return the affected listings."""
    output_folder = storage.resolve_output_folder(spark, output_dir, "price-outliers")
    price_counts = storage.materialized(
        _read_listing_price_counts(spark, data_dir), "listing-prices"
    )
    limits = outliers.price_limits(price_counts, factor=factor)
    if inputs.is_published(spark, data_dir, CALENDAR):
        outlier_rows = outliers.flag_price_outliers(
            inputs.calendar(spark, data_dir), limits
        ).filter("reason IS NOT NULL")
    else:
        outlier_rows = outliers.extract_outlier_rows(
            inputs.raw(spark, data_dir, CALENDAR), limits
        )
    storage.write_and_read(outlier_rows, f"{output_folder}/price_quarantine")
    return outliers.listings_with_outliers(price_counts, limits)


def plausible_neighbourhood_ranking(
    spark: SparkSession, data_dir: str, factor: float = 4.0
) -> DataFrame:
    """Rank the 20 most expensive neighbourhoods in each snapshot, excluding outlier prices."""
    price_counts = storage.materialized(
        _read_listing_price_counts(spark, data_dir), "listing-prices"
    )
    listings = inputs.listings(spark, data_dir, "neighbourhood_cleansed")
    return outliers.plausible_neighbourhood_ranking(
        listings, price_counts, outliers.price_limits(price_counts, factor=factor)
    )


def clip_prices_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each snapshot's prices after iterative three-sigma clipping."""
    return outliers.clip_prices_until_stable(
        inputs.read_calendar_counts(spark, data_dir, *SNAPSHOT_KEY, "price")
    )


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 50th, 95th and 99th percentiles of nightly prices per snapshot and room type."""
    listings = inputs.listings(spark, data_dir, "room_type")
    return comparisons.price_quantiles(
        listings, _read_listing_price_counts(spark, data_dir)
    )


def price_by_review_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing prices across review count bands."""
    listings = inputs.listings(spark, data_dir, "number_of_reviews")
    return comparisons.price_by_review_band(
        listings, _read_listing_price_counts(spark, data_dir)
    )


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each amenity's frequency and the prices of the listings that offer it."""
    return comparisons.amenity_price_premium(
        inputs.listings(spark, data_dir, "price", "amenities")
    )


def event_price_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how prices and availability change during city events."""
    calendar = inputs.calendar(
        spark, data_dir, "city", "calendar_date", "available", "price"
    )
    return comparisons.event_price_uplift(
        calendar, inputs.table(spark, data_dir, "city_events")
    )


def nearby_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's advertised price with the median for its room type within 500 metres."""
    listings = inputs.listings(
        spark, data_dir, "room_type", "price", "latitude", "longitude"
    )
    return nearby.nearby_price_comparison(listings)


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly price index, controlling for changes in the listing mix."""
    calendar = inputs.read_calendar_months(
        spark, data_dir, "city", "listing_id", "price"
    )
    return index.like_for_like_price_index(calendar)


def weekday_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a day-of-week price index by comparing prices within the same listings."""
    return index.weekday_price_index(
        inputs.read_calendar_months(
            spark, data_dir, *LISTING_CALENDAR_KEY, "available", "price"
        )
    )


def _read_listing_price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_calendar_counts(spark, data_dir, *LISTING_CALENDAR_KEY, "price")

"""Job entry points that run the market reports on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.market import analyses, availability, marts, networks, supply
from staymart.operators.nights import LISTING_CALENDAR_KEY
from staymart.sources import inputs, storage, tables


def price_by_room_and_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 room type and neighbourhood combinations by average nightly price."""
    listings = inputs.listings(spark, data_dir, "room_type", "neighbourhood_cleansed")
    return analyses.price_by_room_and_neighbourhood(
        listings, _nightly_prices(spark, data_dir)
    )


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the availability rate for the first 30 calendar dates."""
    return analyses.daily_availability(
        inputs.read_calendar_counts(spark, data_dir, "calendar_date", "available")
    )


def most_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 listings by row count in the join of listings, reviews and calendar."""
    return analyses.most_reviewed_listings(
        inputs.listings(spark, data_dir, "name"),
        _nightly_prices(spark, data_dir),
        inputs.reviews(spark, data_dir, "listing_id", "id"),
    )


def most_reviewed_listings_true_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 listings by distinct review count."""
    return analyses.most_reviewed_listings_true_count(
        inputs.listings(spark, data_dir, "name"),
        _nightly_prices(spark, data_dir),
        inputs.reviews(spark, data_dir, "listing_id", "id"),
    )


def most_active_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active reviewers with their first and last review dates."""
    reviews = inputs.reviews(
        spark, data_dir, "reviewer_id", "reviewer_name", "review_date"
    )
    return analyses.most_active_reviewers(reviews)


def property_types_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 neighbourhood and property type combinations by listing count."""
    listings = inputs.listings(
        spark, data_dir, "neighbourhood_cleansed", "property_type"
    )
    return analyses.property_types_by_neighbourhood(listings)


def price_by_capacity_and_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average nightly price by guest capacity and room type."""
    listings = inputs.listings(spark, data_dir, "accommodates", "room_type")
    return analyses.price_by_capacity_and_room(
        listings, _nightly_prices(spark, data_dir)
    )


def least_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 listings with the lowest ``number_of_reviews`` and their average prices."""
    listings = inputs.listings(spark, data_dir, "name", "number_of_reviews")
    return analyses.least_reviewed_listings(listings, _nightly_prices(spark, data_dir))


def multi_listing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated hosts with multiple listings."""
    listings = inputs.listings(
        spark, data_dir, "host_id", "host_name", "review_scores_rating"
    )
    return analyses.multi_listing_hosts(listings, _nightly_prices(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row market summary with price statistics and distinct counts."""
    listings = inputs.listings(
        spark, data_dir, "room_type", "neighbourhood_cleansed", "host_id"
    )
    return analyses.market_overview(listings, _nightly_prices(spark, data_dir))


def priciest_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most expensive neighbourhoods with at least five priced listings."""
    listings = inputs.listings(spark, data_dir, "neighbourhood_cleansed")
    return analyses.priciest_neighbourhoods(listings, _nightly_prices(spark, data_dir))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count review rows per month for the last 24 months with reviews."""
    return analyses.monthly_review_volume(
        inputs.read_review_counts(spark, data_dir, "review_date")
    )


def neighbourhood_property_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and rank of each property type within its neighbourhood."""
    listings = inputs.listings(
        spark, data_dir, "neighbourhood_cleansed", "property_type"
    )
    return supply.neighbourhood_property_mix(listings)


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of listings among hosts in each city."""
    return supply.host_concentration(inputs.listings(spark, data_dir, "host_id"))


def operator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each host to its operator, the group of accounts linked by shared licences."""
    return networks.operator_networks(
        inputs.listings(spark, data_dir, "host_id", "license")
    )


def licence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many listings in each neighbourhood have a non-placeholder licence number."""
    return supply.licence_coverage(
        inputs.listings(spark, data_dir, "neighbourhood_cleansed", "license")
    )


def listings_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing density per neighbourhood relative to census resident and dwelling counts."""
    listings = inputs.listings(spark, data_dir, "neighbourhood_cleansed")
    return supply.listings_per_resident(
        listings, inputs.table(spark, data_dir, "area_census")
    )


def availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day availability rates over each snapshot's full calendar."""
    return availability.availability_trend(
        inputs.read_calendar_months(spark, data_dir, *LISTING_CALENDAR_KEY, "available")
    )


def availability_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's runs of consecutive open or closed nights."""
    return availability.availability_runs(
        inputs.read_calendar_months(spark, data_dir, *LISTING_CALENDAR_KEY, "available")
    )


def stranded_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open nights that are unbookable because they fall in gaps shorter than the minimum stay."""
    return availability.stranded_nights(
        inputs.listings(spark, data_dir, "room_type", "minimum_nights"),
        inputs.read_calendar_months(
            spark, data_dir, *LISTING_CALENDAR_KEY, "available"
        ),
    )


def monthly_occupancy_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate occupancy and revenue per neighbourhood and month."""
    return availability.monthly_occupancy_and_revenue(
        inputs.listings(spark, data_dir, "neighbourhood_cleansed"),
        inputs.read_calendar_months(
            spark, data_dir, *LISTING_CALENDAR_KEY, "available", "price"
        ),
    )


def listing_summary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write calendar and review measures per listing and snapshot, and return the written table."""
    summary = marts.listing_summary(
        inputs.listings(
            spark, data_dir, "host_id", "neighbourhood_cleansed", "room_type"
        ),
        inputs.read_calendar_counts(
            spark, data_dir, *LISTING_CALENDAR_KEY, "available", "price"
        ),
        inputs.reviews(spark, data_dir, *LISTING_CALENDAR_KEY, "id", "review_date"),
    )
    return tables.write_and_read_partitioned(
        summary,
        f"{storage.resolve_output_folder(spark, output_dir, 'marts')}/listing_summary",
    )


def market_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the price and availability cube for dashboards, and return the written table."""
    cube = marts.market_cube(
        inputs.listings(spark, data_dir, "neighbourhood_cleansed", "room_type"),
        inputs.read_calendar_months(
            spark, data_dir, *LISTING_CALENDAR_KEY, "available", "price"
        ),
    )
    return tables.write_and_read_partitioned(
        cube, f"{storage.resolve_output_folder(spark, output_dir, 'marts')}/market_cube"
    )


def _nightly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_calendar_counts(spark, data_dir, "listing_id", "price")

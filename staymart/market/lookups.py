"""Short ad hoc queries over a data directory.

They expose the rows and counts behind the standard analyses and serve as examples for writing new reports.
Unless stated otherwise, each query covers all cities and snapshots and does not deduplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from staymart.functions import cells, exact
from staymart.functions.expressions import month_label, named_columns
from staymart.operators.entities import LISTING_KEY, key_by_listing, one_row_per_listing
from staymart.operators.nights import NIGHT_KEY
from staymart.operators.tallies import AVAILABLE_ROW_COUNT, PRICED_ROW_COUNT, ROW_COUNT
from staymart.schemas import LISTINGS, REVIEWS, SNAPSHOT_KEY
from staymart.sources import inputs


def listing_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing row's name, neighbourhood and host name, aliased as title, area and host."""
    listings = inputs.listings(
        spark, data_dir, "name", "neighbourhood_cleansed", "host_name"
    )
    return listings.selectExpr(
        *LISTING_KEY,
        "name AS title",
        "neighbourhood_cleansed AS area",
        "host_name AS host",
    )


def listing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing row's latitude and longitude in degrees, with null for non-numeric values."""
    return inputs.listings(spark, data_dir, "latitude", "longitude")


def listing_stay_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing row's guest capacity and minimum and maximum nights as integers."""
    return inputs.listings(
        spark, data_dir, "accommodates", "minimum_nights", "maximum_nights"
    )


def price_per_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertised price per guest, rounded to the cent, for listing rows with a positive price and capacity."""
    listings = inputs.listings(spark, data_dir, "price", "accommodates").filter(
        "price > 0 AND accommodates > 0"
    )
    return listings.selectExpr(
        *LISTING_KEY, f"{exact.divide_rounded('price', 'accommodates')} AS guest_price"
    )


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, non-empty licence values entered by hosts, including placeholders."""
    return (
        inputs.raw(spark, data_dir, LISTINGS)
        .filter("license != ''")
        .select(*LISTING_KEY, "license")
    )


def priced_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar rows with a positive price, as used by the price reports."""
    return inputs.calendar(spark, data_dir, *NIGHT_KEY, "price").filter("price > 0")


def night_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each calendar row as open, closed or unknown based on its availability."""
    state_expr = "CASE WHEN available = 'true' THEN 'open' WHEN available = 'false' THEN 'closed' ELSE 'unknown' END"
    return inputs.calendar(spark, data_dir, *NIGHT_KEY, "available").selectExpr(
        *NIGHT_KEY, f"{state_expr} AS state"
    )


def reviews_with_author_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review rows with a non-null reviewer ID and date, as used by the guest reports."""
    reviews = inputs.reviews(
        spark, data_dir, *SNAPSHOT_KEY, "id", "reviewer_id", "review_date"
    )
    return reviews.filter("reviewer_id IS NOT NULL AND review_date IS NOT NULL")


def iso_dated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review rows whose raw date starts with YYYY-MM-DD, along with the parsed date (null if invalid)."""
    iso_reviews = inputs.raw(spark, data_dir, REVIEWS).filter(
        "`date` RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    )
    return iso_reviews.selectExpr(
        *SNAPSHOT_KEY,
        "id",
        "`date` AS raw_date",
        f"{cells.date('`date`')} AS review_date",
    )


def review_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review row with the month label that the volume reports group by."""
    reviews = inputs.reviews(spark, data_dir, *SNAPSHOT_KEY, "id", "review_date")
    return reviews.selectExpr(
        *SNAPSHOT_KEY, "id", f"{month_label('review_date')} AS review_month"
    )


def listing_rows_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing rows per snapshot and room type."""
    listings = inputs.listings(spark, data_dir, "room_type")
    return listings.groupBy(*SNAPSHOT_KEY, "room_type").agg(
        *named_columns(listing_rows="count(*)")
    )


def listing_rows_by_host_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing rows by the year their host joined."""
    listings = inputs.listings(spark, data_dir, "host_since")
    return listings.groupBy(
        *named_columns(host_year=f"year({cells.date('host_since')})")
    ).agg(*named_columns(listing_rows="count(*)"))


def listings_per_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listings per city and neighbourhood across all snapshots."""
    listings = inputs.listings(spark, data_dir, "neighbourhood_cleansed")
    return listings.groupBy("city", "neighbourhood_cleansed").agg(
        *named_columns(listings="count(DISTINCT id)")
    )


def hosts_with_several_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts with more than one distinct listing."""
    listings = inputs.listings(spark, data_dir, "host_id").filter("host_id IS NOT NULL")
    return (
        listings.groupBy("host_id")
        .agg(*named_columns(listings="count(DISTINCT id)"))
        .filter("listings > 1")
    )


def distinct_counts_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing rows and distinct listings, hosts, neighbourhoods and room types per city."""
    listings = inputs.listings(
        spark, data_dir, "host_id", "neighbourhood_cleansed", "room_type"
    )
    return listings.groupBy("city").agg(
        *named_columns(
            listing_rows="count(*)",
            listings="count(DISTINCT id)",
            hosts="count(DISTINCT host_id)",
            neighbourhoods="count(DISTINCT neighbourhood_cleansed)",
            room_types="count(DISTINCT room_type)",
        )
    )


def rating_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per city and room type, ignoring listing rows with a null rating."""
    listings = inputs.listings(spark, data_dir, "room_type", "review_scores_rating")
    totals = listings.groupBy("city", "room_type").agg(
        *named_columns(ratings=exact.total("review_scores_rating", "1"))
    )
    return totals.selectExpr(
        "city", "room_type", f"{exact.mean('ratings')} AS avg_rating"
    )


def superhost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of listing rows in each snapshot whose host is a superhost."""
    superhost_count_expr = f"count_if({cells.flag('host_is_superhost')} = 'true')"
    listings = inputs.listings(spark, data_dir, "host_is_superhost")
    return listings.groupBy(*SNAPSHOT_KEY).agg(
        *named_columns(pct_superhost=exact.percentage(superhost_count_expr, "count(*)"))
    )


def calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the total, available and priced calendar row counts."""
    count_exprs = {
        "calendar_rows": ROW_COUNT,
        "available_rows": AVAILABLE_ROW_COUNT,
        "priced_rows": PRICED_ROW_COUNT,
    }
    calendar = inputs.read_calendar_counts(spark, data_dir, "available", "price")
    return calendar.agg(
        *named_columns(
            **{name: f"coalesce({expr}, 0)" for name, expr in count_exprs.items()}
        )
    )


def price_range_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum calendar price per snapshot."""
    calendar = inputs.read_calendar_counts(spark, data_dir, *SNAPSHOT_KEY, "price")
    return calendar.groupBy(*SNAPSHOT_KEY).agg(
        *named_columns(min_price="min(price)", max_price="max(price)")
    )


def available_rows_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and available calendar rows per listing."""
    calendar = inputs.read_calendar_counts(spark, data_dir, "listing_id", "available")
    return calendar.groupBy("listing_id").agg(
        *named_columns(calendar_rows=ROW_COUNT, available_rows=AVAILABLE_ROW_COUNT)
    )


def review_rows_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count review rows per snapshot."""
    return (
        inputs.reviews(spark, data_dir)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*named_columns(review_rows="count(*)"))
    )


def review_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null review IDs, reviewer IDs and review dates per snapshot."""
    reviews = inputs.reviews(
        spark, data_dir, *SNAPSHOT_KEY, "id", "reviewer_id", "review_date"
    )
    return reviews.groupBy(*SNAPSHOT_KEY).agg(
        *named_columns(
            with_id="count(id)",
            with_reviewer="count(reviewer_id)",
            with_date="count(review_date)",
        )
    )


def review_span_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last review date for each listing."""
    reviews = inputs.reviews(spark, data_dir, "listing_id", "review_date")
    return reviews.groupBy("listing_id").agg(
        *named_columns(first_review="min(review_date)", last_review="max(review_date)")
    )


def listings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing and calendar row counts for the listing IDs present in both tables."""
    calendar = key_by_listing(
        inputs.read_calendar_counts(spark, data_dir, "listing_id")
    )
    return _count_listing_rows(spark, data_dir).join(
        calendar.groupBy("id").agg(*named_columns(calendar_rows=ROW_COUNT)), "id"
    )


def listings_with_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing and review row counts per listing ID, including listings with no reviews."""
    return _with_review_rows(_count_listing_rows(spark, data_dir), data_dir)


def join_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count per listing ID that joining listings, reviews and calendar on that ID would produce."""
    counts = _with_review_rows(listings_with_calendar(spark, data_dir), data_dir)
    return counts.selectExpr(
        "*", "listing_rows * calendar_rows * greatest(review_rows, 1) AS joined_rows"
    )


def listings_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a positive price, deduplicated per snapshot and sorted by descending price."""
    return _advertised_prices(spark, data_dir).orderBy(desc("price"), *LISTING_KEY)


def dearest_listings(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the listings with the highest advertised prices."""
    return listings_by_price(spark, data_dir).limit(limit)


def cheapest_listings(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the listings with the lowest positive advertised prices."""
    return (
        _advertised_prices(spark, data_dir).orderBy("price", *LISTING_KEY).limit(limit)
    )


def _advertised_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_row_per_listing(
        inputs.listings(spark, data_dir, "price"), "price"
    ).filter("price > 0")


def _count_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        inputs.listings(spark, data_dir)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*named_columns(listing_rows="count(*)"))
    )


def _with_review_rows(ids: DataFrame, data_dir: str) -> DataFrame:
    reviews = key_by_listing(
        inputs.read_review_counts(ids.sparkSession, data_dir, "listing_id")
    )
    return ids.join(
        reviews.groupBy("id").agg(*named_columns(review_rows=ROW_COUNT)), "id", "left"
    ).fillna({"review_rows": 0})

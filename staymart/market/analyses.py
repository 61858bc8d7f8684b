"""The eleven standard market analyses, computed from cleaned tables.

Listings are joined to the calendar with the listing id as the only join key. With multiple snapshots or
duplicate rows the join is many-to-many, and averages are taken over all joined rows.
Filter the inputs to a single snapshot for per-snapshot results.

The full join is never materialized: each side is pre-aggregated to counts and totals per id, which are then
multiplied. Calendars and reviews may be pre-aggregated counts. Ties are broken by the grouping keys, nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr

from staymart.functions import exact
from staymart.functions.expressions import month_label, named_columns
from staymart.operators.entities import key_by_listing
from staymart.operators.tallies import (
    AVAILABLE_ROW_COUNT,
    ROW_COUNT,
    count_by,
    ensure_counts,
)

_PAIR_PRICES = exact.merge_totals("prices", "copies")
_AVG_PRICE = f"{exact.mean('prices')} AS avg_price"
_PRICE_RANGE = {
    "min_price": "round(min(min_price), 2)",
    "max_price": "round(max(max_price), 2)",
}


def price_by_room_and_neighbourhood(
    listings: DataFrame, calendar: DataFrame, *, limit: int = 50
) -> DataFrame:
    """Return the top room type and neighbourhood combinations by average positive nightly price."""
    keys = ("room_type", "neighbourhood_cleansed")
    price_stats = _aggregate_prices(listings, calendar, *keys).selectExpr(
        *keys, _AVG_PRICE, "total_listings"
    )
    return price_stats.orderBy(
        _order_desc("avg_price", "room_type", "neighbourhood_cleansed")
    ).limit(limit)


def daily_availability(calendar: DataFrame, *, limit: int = 30) -> DataFrame:
    """Return the percentage of available rows for the earliest dates. Unknown availability counts as unavailable."""
    return (
        availability_by_date(calendar).orderBy(_order_asc("calendar_date")).limit(limit)
    )


def availability_by_date(calendar: DataFrame, *keys: str) -> DataFrame:
    """Compute total rows, available rows and percentage available, grouped by ``keys`` and date."""
    return (
        ensure_counts(calendar)
        .filter("calendar_date IS NOT NULL")
        .groupBy(*keys, "calendar_date")
        .agg(
            *named_columns(
                total_listings=ROW_COUNT, available_listings=AVAILABLE_ROW_COUNT
            )
        )
        .selectExpr(
            "*",
            f"{exact.percentage('available_listings', 'total_listings')} AS pct_available",
        )
    )


def most_reviewed_listings(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame, *, limit: int = 10
) -> DataFrame:
    """Return the top listings by row count in the join of listings, reviews and priced nights.

    ``num_reviews`` is that row count, as existing dashboards expect, so join fan-out inflates it far above the
    number of reviews. Use ``most_reviewed_listings_true_count`` for the distinct count.
    """
    review_counts = count_by(
        key_by_listing(reviews).filter("review_id IS NOT NULL"), "id"
    )
    return (
        count_by(listings, "id", "name")
        .join(_prices_per_id(calendar.filter("price IS NOT NULL")), "id")
        .join(review_counts.withColumnRenamed("copies", "review_rows"), "id")
        .selectExpr(
            "id",
            "name",
            "copies * prices.weight * review_rows AS num_reviews",
            _AVG_PRICE,
        )
        .orderBy(_order_desc("num_reviews", "id", "name"))
        .limit(limit)
    )


def most_reviewed_listings_true_count(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame, *, limit: int = 10
) -> DataFrame:
    """Return the top priced listings by review count, deduplicating reviews across snapshots."""
    review_counts = (
        key_by_listing(reviews)
        .groupBy("id")
        .agg(*named_columns(num_reviews="count(DISTINCT review_id)"))
    )
    return (
        listings.groupBy("id")
        .agg(*named_columns(name="min(name)"))
        .join(_prices_per_id(calendar.filter("price IS NOT NULL")), "id")
        .join(review_counts.filter("num_reviews > 0"), "id")
        .selectExpr("id", "name", "num_reviews", _AVG_PRICE)
        .orderBy(_order_desc("num_reviews", "id", "name"))
        .limit(limit)
    )


def most_active_reviewers(reviews: DataFrame, *, limit: int = 5) -> DataFrame:
    """Return the top reviewers by dated review rows. Each name a reviewer has used is counted separately."""
    return (
        ensure_counts(reviews)
        .filter("reviewer_id IS NOT NULL AND review_date IS NOT NULL")
        .groupBy("reviewer_id", "reviewer_name")
        .agg(
            *named_columns(
                num_reviews=ROW_COUNT,
                first_review="min(review_date)",
                last_review="max(review_date)",
            )
        )
        .orderBy(_order_desc("num_reviews", "reviewer_id", "reviewer_name"))
        .limit(limit)
    )


def property_types_by_neighbourhood(
    listings: DataFrame, *, limit: int = 50
) -> DataFrame:
    """Return the top neighbourhood and property type combinations by distinct listing count."""
    return (
        listings.filter(
            "neighbourhood_cleansed IS NOT NULL AND property_type IS NOT NULL"
        )
        .groupBy("neighbourhood_cleansed", "property_type")
        .agg(*named_columns(total_listings="count(DISTINCT id)"))
        .orderBy(
            _order_desc("total_listings", "neighbourhood_cleansed", "property_type")
        )
        .limit(limit)
    )


def price_by_capacity_and_room(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the average positive nightly price by guest capacity and room type, highest first."""
    return (
        _aggregate_prices(listings, calendar, "accommodates", "room_type")
        .selectExpr(
            "accommodates AS accommodates_num",
            "room_type",
            _AVG_PRICE,
            "total_listings",
        )
        .orderBy(_order_desc("avg_price", "accommodates_num", "room_type"))
    )


def least_reviewed_listings(
    listings: DataFrame, calendar: DataFrame, *, limit: int = 20
) -> DataFrame:
    """Return the listings with the lowest ``number_of_reviews``, among those with a name and a calendar price."""
    return (
        listings.filter("name IS NOT NULL AND number_of_reviews IS NOT NULL")
        .selectExpr("id", "name", "number_of_reviews AS total_reviews")
        .distinct()
        .join(_prices_per_id(calendar.filter("price IS NOT NULL")), "id")
        .selectExpr("id", "name", "total_reviews", _AVG_PRICE)
        .orderBy(_order_asc("total_reviews", "id", "name"))
        .limit(limit)
    )


def multi_listing_hosts(
    listings: DataFrame, calendar: DataFrame, *, min_listings: int = 2, limit: int = 10
) -> DataFrame:
    """Return the top-rated hosts with multiple listings. Ratings are weighted by each listing's priced nights."""
    host_keys = ("host_id", "host_name")
    host_listings = (
        ensure_counts(listings)
        .filter("host_id IS NOT NULL")
        .groupBy("id", *host_keys)
        .agg(
            *named_columns(
                copies=ROW_COUNT, ratings=exact.total("review_scores_rating", "copies")
            )
        )
    )
    return (
        host_listings.join(_prices_per_id(calendar.filter("price > 0")), "id")
        .groupBy(*host_keys)
        .agg(
            *named_columns(
                total_listings="count(*)",
                ratings=exact.merge_totals("ratings", "prices.weight"),
                prices=_PAIR_PRICES,
            )
        )
        .filter(f"total_listings >= {min_listings:d}")
        .selectExpr(
            *host_keys,
            f"{exact.mean('prices')} AS avg_price_per_host",
            "total_listings",
            f"{exact.mean('ratings')} AS avg_rating",
        )
        .orderBy(_order_desc("avg_rating", "host_id", "host_name"))
        .limit(limit)
    )


def market_overview(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return a single-row summary of all listings with a calendar price, including zero and negative prices."""
    return (
        count_by(listings, "id", "room_type", "neighbourhood_cleansed", "host_id")
        .join(_prices_per_id(calendar.filter("price IS NOT NULL")), "id")
        .agg(
            *named_columns(
                total_listings="count(DISTINCT id)",
                avg_price=_PAIR_PRICES,
                **_PRICE_RANGE,
                unique_room_types="count(DISTINCT room_type)",
                unique_neighbourhoods="count(DISTINCT neighbourhood_cleansed)",
                unique_hosts="count(DISTINCT host_id)",
            )
        )
        .withColumn("avg_price", expr(exact.mean("avg_price")))
    )


def priciest_neighbourhoods(
    listings: DataFrame, calendar: DataFrame, *, min_listings: int = 5, limit: int = 20
) -> DataFrame:
    """Return the most expensive neighbourhoods with at least ``min_listings`` priced listings. Outliers are kept."""
    return (
        _aggregate_prices(listings, calendar, "neighbourhood_cleansed")
        .filter(f"total_listings >= {min_listings:d}")
        .selectExpr(
            "neighbourhood_cleansed",
            "total_listings",
            _AVG_PRICE,
            "min_price",
            "max_price",
        )
        .orderBy(_order_desc("avg_price", "neighbourhood_cleansed"))
        .limit(limit)
    )


def monthly_review_volume(reviews: DataFrame, *, limit: int = 24) -> DataFrame:
    """Count review rows per month for the latest months with reviews, newest first."""
    return (
        ensure_counts(reviews)
        .filter("review_date IS NOT NULL")
        .groupBy(*named_columns(month="trunc(review_date, 'MM')"))
        .agg(*named_columns(total_reviews=ROW_COUNT))
        .selectExpr(f"{month_label('month')} AS review_month", "total_reviews")
        .orderBy(_order_desc("review_month"))
        .limit(limit)
    )


def _order_desc(measure: str, *tiebreakers: str) -> list[Column]:
    return [desc_nulls_last(measure), *_order_asc(*tiebreakers)]


def _order_asc(*columns: str) -> list[Column]:
    return [asc_nulls_last(column) for column in columns]


def _prices_per_id(calendar: DataFrame) -> DataFrame:
    return (
        key_by_listing(ensure_counts(calendar))
        .groupBy("id")
        .agg(
            *named_columns(
                prices=exact.total("price", "copies"),
                min_price="min(price)",
                max_price="max(price)",
            )
        )
    )


def _aggregate_prices(
    listings: DataFrame, calendar: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate positive prices by non-null ``keys``. Ids are unique per group, so ``count(*)`` counts listings."""
    return (
        count_by(
            listings.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)),
            "id",
            *keys,
        )
        .join(_prices_per_id(calendar.filter("price > 0")), "id")
        .groupBy(*keys)
        .agg(
            *named_columns(
                total_listings="count(*)", prices=_PAIR_PRICES, **_PRICE_RANGE
            )
        )
    )

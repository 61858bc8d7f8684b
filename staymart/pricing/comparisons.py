"""Compare prices by room type, review count, amenity and city event. Calendar inputs may be pre-aggregated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.amenities import parse_amenities
from staymart.functions.expressions import named_columns
from staymart.operators.entities import LISTING_KEY, key_by_listing, one_row_per_listing
from staymart.operators.quantiles import compute_medians, compute_order_statistics
from staymart.operators.tallies import (
    AVAILABLE_ROW_COUNT,
    PRICE_SUM,
    ROW_COUNT,
    has_counts,
    count_by,
    ensure_counts,
)
from staymart.schemas import SNAPSHOT_KEY
from staymart.sources.storage import materialized

PERCENTILES = (5, 50, 95, 99)


def price_quantiles(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the ``PERCENTILES`` of positive nightly prices per snapshot and room type.

    Percentiles are computed from counts per price, so there is no rank error. The counts are also far smaller
    than the full calendar, which a quantile sketch would have to process row by row.
    """
    prices = key_by_listing(calendar).filter("price > 0")
    prices = prices if has_counts(prices) else count_by(prices, *LISTING_KEY, "price")
    prices = prices.join(
        one_row_per_listing(listings, "room_type").filter("room_type IS NOT NULL"),
        list(LISTING_KEY),
    )
    rank_exprs = {
        f"p{percentile:02d}": f"({percentile} * n + 99) div 100"
        for percentile in PERCENTILES
    }
    percentiles_df = compute_order_statistics(
        prices, [*SNAPSHOT_KEY, "room_type"], "price", **rank_exprs
    )
    return percentiles_df.selectExpr(
        *SNAPSHOT_KEY, "room_type", "n AS priced_rows", *rank_exprs
    )


def price_by_review_band(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum of listings' average nightly prices per ``number_of_reviews`` band."""
    band_expr = """CASE WHEN number_of_reviews >= 20 THEN '20+' WHEN number_of_reviews >= 5 THEN '5-19'
                   WHEN number_of_reviews >= 1 THEN '1-4' ELSE '0' END"""
    avg_nightly_prices = (
        key_by_listing(ensure_counts(calendar))
        .filter("price > 0")
        .groupBy(*LISTING_KEY)
        .agg(*named_columns(price=f"{PRICE_SUM} / {ROW_COUNT}"))
    )
    banded_listings = (
        one_row_per_listing(listings, "number_of_reviews")
        .filter("number_of_reviews >= 0")
        .join(avg_nightly_prices, list(LISTING_KEY))
        .selectExpr(*SNAPSHOT_KEY, f"{band_expr} AS review_band", "price")
    )
    return compute_medians(
        banded_listings, [*SNAPSHOT_KEY, "review_band"], "price", max_price="n"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "review_band",
        "n AS listings",
        "mean AS avg_price",
        "median AS median_price",
        "max_price",
    )


def amenity_price_premium(listings: DataFrame) -> DataFrame:
    """Compute each amenity's share of listings and their median advertised price relative to the snapshot median.

    Amenity names are trimmed and lowercased before comparison. Listings with a malformed amenity list are excluded.
    """
    # Append an empty-string sentinel to every listing to get the snapshot median. Real amenity names are never empty.
    listing_amenities = (
        one_row_per_listing(listings, "price", "amenities")
        .filter("price > 0")
        .selectExpr(
            *SNAPSHOT_KEY,
            "price",
            f"explode(array_append({parse_amenities('amenities')}, '')) AS amenity",
        )
    )
    amenity_medians = materialized(
        compute_medians(listing_amenities, [*SNAPSHOT_KEY, "amenity"], "price"),
        "amenity-medians",
    )
    snapshot_medians = amenity_medians.filter("amenity = ''").selectExpr(
        *SNAPSHOT_KEY, "n AS all_listings", "median AS overall_median"
    )
    return (
        amenity_medians.filter("amenity != ''")
        .join(snapshot_medians, list(SNAPSHOT_KEY))
        .selectExpr(
            *SNAPSHOT_KEY,
            "amenity",
            "n AS listings",
            "n / all_listings AS share",
            "median AS median_price",
            "median / overall_median AS price_ratio",
        )
    )


def event_price_uplift(
    calendar: DataFrame, events: DataFrame, *, baseline_days: int = 14
) -> DataFrame:
    """Compare prices and availability during each event with the ``baseline_days`` before and after it.

    The calendar is aggregated to one row per city and date, and joined only on the months that an event and its
    baseline overlap. Events with no end date last one day; events that end before they start are excluded.
    """
    daily_stats = (
        ensure_counts(calendar)
        .filter("price > 0")
        .groupBy("city", "calendar_date")
        .agg(
            *named_columns(
                day_rows=ROW_COUNT, open_rows=AVAILABLE_ROW_COUNT, price_sum=PRICE_SUM
            )
        )
        .selectExpr("*", "trunc(calendar_date, 'MM') AS month")
    )
    baseline_start = f"date_sub(start_date, {baseline_days:d})"
    baseline_end = f"date_add(end_date, {baseline_days:d})"
    months_expr = f"sequence(trunc({baseline_start}, 'MM'), trunc({baseline_end}, 'MM'), INTERVAL 1 MONTH)"
    is_event_day = "calendar_date BETWEEN start_date AND end_date"
    period_filters = {
        "event": is_event_day,
        "baseline": f"calendar_date BETWEEN {baseline_start} AND {baseline_end} AND NOT {is_event_day}",
    }
    aggregates = {}
    for period, condition in period_filters.items():
        row_count, available_count, price_sum = (
            f"sum({name}) FILTER (WHERE {condition})"
            for name in ("day_rows", "open_rows", "price_sum")
        )
        aggregates[f"{period}_rows"] = f"coalesce({row_count}, 0)"
        aggregates[f"{period}_price"] = f"{price_sum} / {row_count}"
        aggregates[f"{period}_open_share"] = f"{available_count} / {row_count}"
    return (
        events.selectExpr(
            "event_id",
            "city",
            "start_date",
            "coalesce(end_date, start_date) AS end_date",
        )
        .filter("end_date >= start_date")
        .selectExpr("*", f"explode({months_expr}) AS month")
        .join(daily_stats, ["city", "month"], "left")
        .groupBy("event_id")
        .agg(*named_columns(**aggregates))
        .selectExpr(
            "event_id",
            "event_rows",
            "baseline_rows",
            "event_price",
            "baseline_price",
            "event_price / baseline_price AS price_ratio",
            "event_open_share",
            "baseline_open_share",
        )
    )

"""Summary tables that dashboards and downstream reports read instead of the calendar."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from staymart.functions.expressions import month_label, named_columns, over
from staymart.operators.entities import LISTING_KEY, key_by_listing, one_row_per_listing
from staymart.operators.tallies import (
    AVAILABLE_ROW_COUNT,
    PRICE_SUM,
    PRICED_ROW_COUNT,
    ROW_COUNT,
    ensure_counts,
    ensure_month_masks,
)
from staymart.schemas import SNAPSHOT_KEY

CUBE_DIMENSIONS = ("neighbourhood_cleansed", "room_type", "stay_month")

_CALENDAR_SUMS = {
    "calendar_rows": ROW_COUNT,
    "available_rows": AVAILABLE_ROW_COUNT,
    "priced_rows": PRICED_ROW_COUNT,
    "price_sum": PRICE_SUM,
}


def listing_summary(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute calendar and review measures per listing and snapshot. The calendar may be pre-aggregated counts.

    Calendar and reviews are each aggregated to one row per listing before the join to avoid fan-out.
    """
    attributes = ("host_id", "neighbourhood_cleansed", "room_type")
    positive_price = "if(price > 0, price, NULL)"
    calendar_stats = (
        key_by_listing(ensure_counts(calendar))
        .groupBy(*LISTING_KEY)
        .agg(
            *named_columns(
                **_CALENDAR_SUMS,
                min_price=f"min({positive_price})",
                max_price=f"max({positive_price})",
            )
        )
    )
    review_stats = (
        key_by_listing(reviews)
        .groupBy(*LISTING_KEY)
        .agg(
            *named_columns(
                reviews="count(DISTINCT review_id)", last_review_date="max(review_date)"
            )
        )
    )
    return (
        one_row_per_listing(listings, *attributes)
        .join(calendar_stats, list(LISTING_KEY), "left")
        .join(review_stats, list(LISTING_KEY), "left")
        .selectExpr(
            *LISTING_KEY,
            *attributes,
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("calendar_rows", "available_rows", "priced_rows")
            ),
            "try_divide(price_sum, priced_rows) AS avg_price",
            "min_price",
            "max_price",
            "coalesce(reviews, 0) AS reviews",
            "last_review_date",
        )
    )


def market_cube(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a price and availability cube per snapshot over neighbourhood, room type and month.

    ``subtotal_level`` is the grouping id, with a bit set for each rolled-up dimension (4, 2 and 1, in that
    order). It distinguishes a subtotal from a group whose dimension value is null.

    A listing has one neighbourhood and one room type but many months. Counting it only in its first month
    makes the distinct listing count additive across months, so subtotals roll up from the finest grain rather
    than from eight copies of the calendar. The calendar may be pre-aggregated to monthly bitmasks.
    """
    sums = {name: f"sum({name})" for name in _CALENDAR_SUMS}
    base_aggregates = (
        key_by_listing(ensure_month_masks(calendar))
        .groupBy(*LISTING_KEY, "month")
        .agg(*named_columns(**_CALENDAR_SUMS))
        .selectExpr(
            "*", f"row_number() {over(LISTING_KEY, 'month')} = 1 AS first_month"
        )
        .join(
            one_row_per_listing(listings, "neighbourhood_cleansed", "room_type"),
            list(LISTING_KEY),
        )
        .groupBy(
            *SNAPSHOT_KEY,
            "neighbourhood_cleansed",
            "room_type",
            *named_columns(stay_month=month_label("month")),
        )
        .agg(
            *named_columns(present="count(*)", starting="count_if(first_month)", **sums)
        )
    )
    grouping_sets = [
        [*SNAPSHOT_KEY, *dims]
        for size in range(4)
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    measures = {
        "listings": "if(grouping(stay_month) = 1, sum(starting), sum(present))",
        "calendar_rows": "sum(calendar_rows)",
        "available_rows": "sum(available_rows)",
        "avg_price": "try_divide(sum(price_sum), sum(priced_rows))",
    }
    return (
        base_aggregates.groupingSets(grouping_sets, *SNAPSHOT_KEY, *CUBE_DIMENSIONS)
        .agg(*named_columns(subtotal_level="int(grouping_id())", **measures))
        .select(*SNAPSHOT_KEY, "subtotal_level", *CUBE_DIMENSIONS, *measures)
    )

"""Availability and occupancy reports. Night counts are deduplicated by listing and date.

Calendars may be pre-aggregated to monthly bitmasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import month_label, named_columns, over
from staymart.operators import nights
from staymart.operators.entities import LISTING_KEY, key_by_listing, one_row_per_listing
from staymart.operators.tallies import (
    AVAILABLE_ROW_COUNT,
    PRICE_SUM,
    PRICED_ROW_COUNT,
    ROW_COUNT,
    ensure_month_masks,
)
from staymart.schemas import SNAPSHOT_KEY


def availability_trend(calendar: DataFrame) -> DataFrame:
    """Compute the percentage of open nights per snapshot and date, and over a trailing seven-day window."""
    window_7d = over(
        SNAPSHOT_KEY, "days_ahead", "RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    )
    return (
        nights.build_availability_masks(calendar)
        .selectExpr("*", nights.EXPLODE_DAYS)
        .filter("getbit(open | closed, day) = 1")
        .groupBy(*SNAPSHOT_KEY, *named_columns(calendar_date="date_add(month, day)"))
        .agg(*named_columns(nights="count(*)", open_nights="sum(getbit(open, day))"))
        .selectExpr(
            *SNAPSHOT_KEY,
            "calendar_date",
            "datediff(calendar_date, snapshot_date) AS days_ahead",
            "nights",
            "open_nights",
        )
        .selectExpr(
            "*",
            "100 * open_nights / nights AS pct_open",
            f"100 * sum(open_nights) {window_7d} / sum(nights) {window_7d} AS pct_open_7d",
        )
    )


def availability_runs(calendar: DataFrame) -> DataFrame:
    """Find each listing's runs of consecutive open or closed nights. Long closed runs are rarely bookings."""
    state_masks = nights.build_availability_masks(calendar).selectExpr(
        *nights.LISTING_CALENDAR_KEY,
        "month",
        "stack(2, 'open', open, 'closed', closed) AS (state, mask)",
    )
    return nights.find_consecutive_runs(
        state_masks, [*nights.LISTING_CALENDAR_KEY, "state"]
    ).selectExpr(
        *nights.LISTING_CALENDAR_KEY,
        "run_start",
        "run_end",
        "state",
        "datediff(run_end, run_start) + 1 AS nights",
    )


def stranded_nights(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count open nights that cannot be booked, per snapshot and room type.

    A run of open nights is unbookable if it has a closed night on both sides and is shorter than the listing's
    minimum stay. Raw availability includes these nights, so it overstates bookable supply.
    """
    run_window = over(LISTING_KEY, "run_start")
    is_enclosed = f"lag(run_end) {run_window} = run_start - 1 AND lead(run_start) {run_window} = run_end + 1"
    return (
        key_by_listing(availability_runs(calendar))
        .selectExpr("*", f"{is_enclosed} AS enclosed")
        .filter("state = 'open'")
        .join(
            one_row_per_listing(listings, "room_type", "minimum_nights"),
            list(LISTING_KEY),
        )
        .groupBy(*SNAPSHOT_KEY, "room_type")
        .agg(
            *named_columns(
                open_nights="sum(nights)",
                stranded="sum(if(enclosed AND nights < minimum_nights, nights, 0))",
            )
        )
        .selectExpr("*", "stranded / open_nights AS stranded_share")
    )


def monthly_occupancy_and_revenue(
    listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate monthly occupancy and revenue per neighbourhood, assuming each closed night sold at its lowest price.

    Hosts also block nights for their own use, so both figures are upper bounds.
    """
    monthly_stats = (
        key_by_listing(nights.build_price_masks(calendar))
        .groupBy(*LISTING_KEY, "month")
        .agg(
            *named_columns(
                nights="max(bit_count(open | closed))",
                closed_nights="max(bit_count(closed))",
                sold_nights="sum(bit_count(closed & lowest))",
                revenue="sum(bit_count(closed & lowest) * price)",
            )
        )
        .filter("nights > 0")
    )
    return (
        monthly_stats.join(
            one_row_per_listing(listings, "neighbourhood_cleansed"), list(LISTING_KEY)
        )
        .groupBy(
            *SNAPSHOT_KEY,
            "neighbourhood_cleansed",
            *named_columns(stay_month=month_label("month")),
        )
        .agg(
            *named_columns(
                nights="sum(nights)",
                closed_nights="sum(closed_nights)",
                occupancy="sum(closed_nights) / sum(nights)",
                revenue="coalesce(sum(revenue), 0)",
                avg_closed_price="try_divide(sum(revenue), sum(sold_nights))",
            )
        )
    )


def monthly_calendar_summary(calendar: DataFrame) -> DataFrame:
    """Compute total rows, available rows and average positive price per snapshot and stay month."""
    measures = {
        "calendar_rows": ROW_COUNT,
        "available_rows": AVAILABLE_ROW_COUNT,
        "avg_price": f"try_divide({PRICE_SUM}, {PRICED_ROW_COUNT})",
    }
    return (
        ensure_month_masks(calendar)
        .groupBy(*SNAPSHOT_KEY, "month")
        .agg(*named_columns(**measures))
        .selectExpr(*SNAPSHOT_KEY, f"{month_label('month')} AS stay_month", *measures)
    )

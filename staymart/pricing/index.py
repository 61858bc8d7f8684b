"""Price indexes based on within-listing comparisons, so changes in the listing mix do not bias them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import month_label, named_columns, over
from staymart.operators.nights import LISTING_CALENDAR_KEY, build_price_masks
from staymart.operators.tallies import ensure_month_masks
from staymart.schemas import SNAPSHOT_KEY
from staymart.tasks.least_squares import month_effects


def like_for_like_price_index(calendar: DataFrame) -> DataFrame:
    """Compute each city's price index by stay month, with its earliest month as the base (100).

    Fits each listing's monthly mean log price by least squares with listing and month fixed effects, so
    expensive listings entering or leaving the market do not move the index. A month that is not connected
    to the base month through overlapping listings has no index.

    Demeaning by listing removes the listing effects exactly. Spark aggregates the remaining normal
    equations, one per month, and only that small system is solved in a task. The calendar may be
    pre-aggregated by month.
    """
    effects_df = (
        _build_normal_equations(calendar)
        .groupBy("city")
        .applyInArrow(
            month_effects, "city STRING, month DATE, listings BIGINT, effect DOUBLE"
        )
    )
    return effects_df.selectExpr(
        "city",
        f"{month_label('month')} AS stay_month",
        "listings",
        "100 * exp(effect) AS price_index",
    )


def weekday_price_index(calendar: DataFrame) -> DataFrame:
    """Compute each snapshot's price index by ``weekday`` (Monday = 1). The calendar may be pre-aggregated by month.

    Each night's lowest price is indexed against the listing's geometric mean for that month (100).
    """
    listing_month_window = over([*LISTING_CALENDAR_KEY, "month"])
    # Set every seventh bit, then shift the mask to the weekday's first occurrence in the month.
    weekday_mask = f"shiftleft({sum(1 << day for day in range(0, 31, 7))}L, pmod(weekday - 1 - weekday(month), 7))"
    return (
        build_price_masks(calendar)
        .filter("lowest != 0")
        .selectExpr(
            *SNAPSHOT_KEY,
            "month",
            "lowest",
            f"ln(price) - sum(bit_count(lowest) * ln(price)) {listing_month_window} / sum(bit_count(lowest)) {listing_month_window} AS deviation",
        )
        .selectExpr("*", "explode(sequence(1, 7)) AS weekday")
        .selectExpr("*", f"bit_count(lowest & {weekday_mask}) AS nights")
        .filter("nights > 0")
        .groupBy(*SNAPSHOT_KEY, "weekday")
        .agg(
            *named_columns(
                nights="sum(nights)",
                price_index="100 * exp(sum(nights * deviation) / sum(nights))",
            )
        )
    )


def _build_normal_equations(calendar: DataFrame) -> DataFrame:
    """Build each city's month-by-month normal matrix entries, using one observation per listing and month."""
    listing_window = over(["city", "listing_id"])
    observations = (
        ensure_month_masks(calendar)
        .filter("listing_id IS NOT NULL AND month IS NOT NULL AND price > 0")
        .groupBy("city", "listing_id", "month")
        .agg(*named_columns(level="sum(copies * ln(price)) / sum(copies)"))
        .selectExpr(
            "city",
            "month",
            f"level - avg(level) {listing_window} AS deviation",
            f"sort_array(collect_list(month) {listing_window}) AS months",
        )
    )
    # Listings observed in the same months contribute identical matrices, so aggregate them before the explode.
    diagonal_indicator = "int(month = other_month)"
    return (
        observations.groupBy("city", "months", "month")
        .agg(*named_columns(listings="count(*)", deviation="sum(deviation)"))
        .selectExpr("*", "explode(months) AS other_month")
        .groupBy("city", "month", "other_month")
        .agg(
            *named_columns(
                weight=f"sum(listings * ({diagonal_indicator} - 1 / size(months)))",
                deviation=f"sum(deviation * {diagonal_indicator})",
                listings="sum(listings)",
            )
        )
    )

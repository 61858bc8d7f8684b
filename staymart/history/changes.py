"""Changes between consecutive snapshots of a city. Snapshot dates may differ across cities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import month_label, named_columns, over
from staymart.operators.entities import (
    LISTING_KEY,
    key_by_listing,
    one_row_per_listing,
    with_adjacent_snapshots,
)
from staymart.operators.nights import (
    LISTING_CALENDAR_KEY,
    build_price_masks,
    build_availability_masks,
)
from staymart.operators.skew import LookupTable
from staymart.operators.tallies import (
    AVAILABLE_ROW_COUNT,
    PRICE_SUM,
    ROW_COUNT,
    ensure_counts,
)
from staymart.schemas import SNAPSHOT_KEY

TRACKED_COLUMNS = ("price", "room_type", "host_id")

_CITY_SNAPSHOT_WINDOW = over(["city"], "snapshot_date")

# A group's distinct snapshot dates. The array is bounded by the city's snapshot count, even with duplicate rows.
_SNAPSHOT_DATES = "sort_array(collect_set(snapshot_date))"


def listing_change_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of listings, with inclusive ``valid_from`` and exclusive ``valid_to`` dates.

    A new version starts when a tracked column changes or the listing returns after an absence. The
    current version has a null ``valid_to``.
    """
    listing_window = over(["city", "id"], "snapshot_date")
    unchanged = " AND ".join(
        f"{name} <=> lag({name}) {listing_window}" for name in TRACKED_COLUMNS
    )
    return (
        LookupTable(with_adjacent_snapshots(listings.select(*SNAPSHOT_KEY).distinct()))
        .attach(
            one_row_per_listing(listings, *TRACKED_COLUMNS),
            SNAPSHOT_KEY,
            spread_by=["id"],
        )
        .selectExpr(
            "*",
            f"lag(next_snapshot) {listing_window} <=> snapshot_date AND {unchanged} AS continues",
        )
        .selectExpr("*", f"int(count_if(NOT continues) {listing_window}) AS version")
        .groupBy("city", "id", "version", *TRACKED_COLUMNS)
        .agg(
            *named_columns(
                valid_from="min(snapshot_date)",
                valid_to="max_by(next_snapshot, snapshot_date)",
            )
        )
        .select("city", "id", "version", "valid_from", "valid_to", *TRACKED_COLUMNS)
    )


def listing_churn(listings: DataFrame) -> DataFrame:
    """Count retained, new, returning and removed listings in each snapshot relative to the previous one."""
    listing_snapshots = listings.groupBy("city", "id").agg(
        *named_columns(seen_in=_SNAPSHOT_DATES)
    )
    # Rows with a null id are not counted, but are kept so that their snapshot still appears.
    snapshot_counts = (
        listing_snapshots.groupBy("city", "seen_in")
        .agg(*named_columns(listings="count(id)"))
        .selectExpr("*", "posexplode(seen_in) AS (index, snapshot_date)")
        .groupBy(*SNAPSHOT_KEY, *named_columns(seen_before="get(seen_in, index - 1)"))
        .agg(*named_columns(listings="sum(listings)"))
    )
    return (
        with_adjacent_snapshots(snapshot_counts)
        .groupBy(*SNAPSHOT_KEY, "previous_snapshot")
        .agg(
            *named_columns(
                listings="sum(listings)",
                kept="sum(if(seen_before = previous_snapshot, listings, 0))",
                added="sum(if(seen_before IS NULL, listings, 0))",
                returned="sum(if(seen_before < previous_snapshot, listings, 0))",
            )
        )
        .selectExpr(
            "*", f"lag(listings, 1, 0) {_CITY_SNAPSHOT_WINDOW} - kept AS removed"
        )
    )


def snapshot_market_trend(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute priced supply, price and availability trends by snapshot. ``calendar`` may be pre-aggregated."""
    price_totals = (
        key_by_listing(ensure_counts(calendar))
        .filter("price > 0")
        .groupBy(*LISTING_KEY)
        .agg(
            *named_columns(
                priced_rows=ROW_COUNT,
                available_rows=AVAILABLE_ROW_COUNT,
                price_sum=PRICE_SUM,
            )
        )
    )
    return (
        one_row_per_listing(listings, "host_id")
        .join(price_totals, list(LISTING_KEY))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *named_columns(
                listings="count(*)",
                hosts="count(DISTINCT host_id)",
                avg_price="sum(price_sum) / sum(priced_rows)",
                pct_available="100 * sum(available_rows) / sum(priced_rows)",
            )
        )
        .selectExpr(
            "*",
            f"lag(snapshot_date) {_CITY_SNAPSHOT_WINDOW} AS previous_snapshot",
            f"listings - lag(listings) {_CITY_SNAPSHOT_WINDOW} AS listings_change",
            f"avg_price / lag(avg_price) {_CITY_SNAPSHOT_WINDOW} AS price_ratio",
        )
    )


def booking_pickup(calendar: DataFrame) -> DataFrame:
    """Count nights closed (bookings) or reopened (cancellations) since the previous snapshot, by stay month."""
    listing_month_window = over(["city", "listing_id", "month"], "snapshot_date")
    count_exprs = {
        "compared_nights": "sum(bit_count((open | closed) & (open_before | closed_before)))",
        "was_open": "sum(bit_count((open | closed) & open_before))",
        "taken": "sum(bit_count(closed & open_before))",
        "released": "sum(bit_count(open & closed_before))",
    }
    comparisons = (
        build_availability_masks(calendar)
        .selectExpr(
            "*",
            f"lag(snapshot_date) {listing_month_window} AS seen_before",
            f"lag(open) {listing_month_window} AS open_before",
            f"lag(closed) {listing_month_window} AS closed_before",
        )
        .groupBy(*SNAPSHOT_KEY, "seen_before", "month")
        .agg(*named_columns(**count_exprs))
    )
    return _compare_with_previous_snapshot(
        comparisons, *count_exprs, "try_divide(taken, was_open) AS pickup_rate"
    )


def night_repricing(calendar: DataFrame) -> DataFrame:
    """Summarise price changes for nights that stayed available since the previous snapshot, by stay month.

    ``price_ratio`` is the geometric mean of new over old price, including unchanged nights. Larger cuts
    as the stay month approaches indicate last-minute discounts.
    """
    listing_month_window = over(["city", "listing_id", "month"], "snapshot_date")
    # Each night has one lowest price, so the list holds at most 31 offers per month.
    offers_expr = (
        "collect_list(if(open & lowest != 0, struct(price, open & lowest), NULL))"
    )
    count_exprs = {
        "compared_nights": "sum(nights)",
        "raised": "sum(if(price > price_before, nights, 0))",
        "lowered": "sum(if(price < price_before, nights, 0))",
    }
    comparisons = (
        build_price_masks(calendar)
        .groupBy(*LISTING_CALENDAR_KEY, "month")
        .agg(*named_columns(offers=offers_expr))
        .select(
            "*",
            *named_columns(
                seen_before=f"lag(snapshot_date) {listing_month_window}",
                offers_before=f"lag(offers) {listing_month_window}",
            ),
        )
        .selectExpr("*", "inline_outer(offers) AS (price, days)")
        .selectExpr("*", "inline_outer(offers_before) AS (price_before, days_before)")
        .selectExpr("*", "bit_count(days & days_before) AS nights")
        .groupBy(*SNAPSHOT_KEY, "seen_before", "month")
        .agg(
            *named_columns(
                **count_exprs, log_change="sum(nights * ln(price / price_before))"
            )
        )
    )
    return _compare_with_previous_snapshot(
        comparisons, *count_exprs, "exp(log_change / compared_nights) AS price_ratio"
    )


def late_and_withdrawn_reviews(reviews: DataFrame) -> DataFrame:
    """Count late-arriving and withdrawn reviews by snapshot and review month.

    A review is late if it first appears in one snapshot but is dated before the previous one. It is
    withdrawn if it is in the previous snapshot but missing from the current one.
    """
    # Rows with a null id or date are not counted, but are kept so that their snapshot still appears.
    snapshot_counts = (
        reviews.groupBy("city", "id")
        .agg(*named_columns(review_date="min(review_date)", seen_in=_SNAPSHOT_DATES))
        .selectExpr("*", "posexplode(seen_in) AS (index, snapshot_date)")
        .groupBy(
            *SNAPSHOT_KEY,
            "review_date",
            *named_columns(is_first="index = 0", seen_next="get(seen_in, index + 1)"),
        )
        .agg(*named_columns(reviews="count(id, review_date)"))
    )
    late_expr = "if(is_first AND review_date < previous_snapshot, reviews, 0)"
    withdrawn_expr = "if(seen_next <=> next_snapshot, 0, reviews)"
    return (
        with_adjacent_snapshots(snapshot_counts)
        .selectExpr(
            "city",
            f"{month_label('review_date')} AS review_month",
            f"stack(2, snapshot_date, {late_expr}, 0L, next_snapshot, 0L, {withdrawn_expr}) AS (snapshot_date, late, withdrawn)",
        )
        .filter("late + withdrawn > 0")
        .groupBy(*SNAPSHOT_KEY, "review_month")
        .agg(
            *named_columns(late_reviews="sum(late)", withdrawn_reviews="sum(withdrawn)")
        )
    )


def price_observations(listings: DataFrame) -> DataFrame:
    """Return each listing's lowest positive advertised price per snapshot. This is idempotent."""
    return one_row_per_listing(listings.filter("price > 0"), "price")


def price_changes(listings: DataFrame) -> DataFrame:
    """Return the snapshots in which a listing's advertised price differs from its last observed price."""
    listing_window = over(["city", "id"], "snapshot_date")
    return (
        price_observations(listings)
        .selectExpr(
            "city",
            "id",
            "snapshot_date",
            f"lag(snapshot_date) {listing_window} AS previous_snapshot",
            f"lag(price) {listing_window} AS previous_price",
            "price",
        )
        .filter("price != previous_price")
        .selectExpr("*", "price / previous_price AS price_ratio")
    )


def _compare_with_previous_snapshot(
    comparisons: DataFrame, *measures: str
) -> DataFrame:
    """Select ``measures`` for non-empty comparisons where ``seen_before`` is the city's previous snapshot."""
    return (
        with_adjacent_snapshots(comparisons)
        .filter("seen_before = previous_snapshot AND compared_nights > 0")
        .selectExpr(*SNAPSHOT_KEY, f"{month_label('month')} AS stay_month", *measures)
    )

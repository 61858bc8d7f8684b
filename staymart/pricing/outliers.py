"""Detect nightly price outliers such as typos and placeholders. Calendar inputs may be pre-aggregated counts."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from staymart.cleaning.tables import clean, with_pushdown_barrier
from staymart.functions import cells, exact
from staymart.functions.expressions import named_columns, over
from staymart.operators.combine import stacked
from staymart.operators.entities import LISTING_KEY, key_by_listing, one_row_per_listing
from staymart.operators.quantiles import compute_order_statistics
from staymart.operators.skew import LookupTable
from staymart.operators.tallies import ROW_COUNT, count_by, ensure_counts
from staymart.schemas import CALENDAR, SNAPSHOT_KEY, Kind
from staymart.sources.storage import materialized

# In standard deviations. Keeps a price exactly on the boundary (e.g. one outlier among ten) despite rounding error.
_BOUNDARY_TOLERANCE = 1e-10


def price_limits(calendar: DataFrame, *, factor: float = 4.0) -> LookupTable:
    """Compute each snapshot's outlier limits from its price quartiles: ``q1 / factor`` and ``q3 * factor``."""
    quartiles = compute_order_statistics(
        calendar.filter("price > 0"),
        SNAPSHOT_KEY,
        "price",
        q1="(n + 3) div 4",
        q3="(3 * n + 3) div 4",
    )
    return LookupTable(
        quartiles.selectExpr(
            *SNAPSHOT_KEY,
            f"q1 / {factor}D AS lower_limit",
            f"q3 * {factor}D AS upper_limit",
        )
    )


def flag_price_outliers(calendar: DataFrame, limits: LookupTable) -> DataFrame:
    """Return rows with a positive price, adding their limits and a ``reason``: low, high, or null if in range."""
    reason_expr = "CASE WHEN price < lower_limit THEN 'low' WHEN price > upper_limit THEN 'high' END AS reason"
    return limits.attach(
        calendar.filter("price > 0"), SNAPSHOT_KEY, spread_by=["*"]
    ).selectExpr("*", reason_expr)


def extract_outlier_rows(raw_calendar: DataFrame, limits: LookupTable) -> DataFrame:
    """Return fully cleaned rows whose price is outside ``limits``. Only the price is cleaned before filtering."""
    price_expr = cells.clean_cell("price", Kind.PRICE)
    with_parsed_price = raw_calendar.selectExpr(
        "* EXCEPT (price)", "price AS raw_price", f"{price_expr} AS price"
    )
    outliers = flag_price_outliers(
        with_pushdown_barrier(with_parsed_price, ["price"]), limits
    ).filter("reason IS NOT NULL")
    raw_outliers = outliers.drop("price").withColumnRenamed("raw_price", "price")
    return clean(raw_outliers, CALENDAR, carry=["lower_limit", "upper_limit", "reason"])


def listings_with_outliers(calendar: DataFrame, limits: LookupTable) -> DataFrame:
    """Return listings that have prices outside ``limits``, with counts of low and high outliers."""
    return (
        flag_price_outliers(
            ensure_counts(calendar).filter("listing_id IS NOT NULL"), limits
        )
        .groupBy(*SNAPSHOT_KEY, "listing_id")
        .agg(
            *named_columns(
                priced_rows=ROW_COUNT,
                low_rows="sum(if(reason = 'low', copies, 0))",
                high_rows="sum(if(reason = 'high', copies, 0))",
                lower_limit="max(lower_limit)",
                upper_limit="max(upper_limit)",
            )
        )
        .filter("low_rows + high_rows > 0")
    )


def plausible_neighbourhood_ranking(
    listings: DataFrame,
    calendar: DataFrame,
    limits: LookupTable,
    *,
    min_listings: int = 5,
    limit: int = 20,
) -> DataFrame:
    """Rank each snapshot's most expensive neighbourhoods, using only prices within ``limits``."""
    price_totals = (
        key_by_listing(flag_price_outliers(ensure_counts(calendar), limits))
        .filter("reason IS NULL")
        .groupBy(*LISTING_KEY)
        .agg(*named_columns(prices=exact.total("price", "copies")))
    )
    return (
        one_row_per_listing(listings, "neighbourhood_cleansed")
        .filter("neighbourhood_cleansed IS NOT NULL")
        .join(price_totals, list(LISTING_KEY))
        .groupBy(*SNAPSHOT_KEY, "neighbourhood_cleansed")
        .agg(
            *named_columns(
                total_listings="count(*)", prices=exact.merge_totals("prices")
            )
        )
        .filter(f"total_listings >= {min_listings:d}")
        .selectExpr(
            *SNAPSHOT_KEY,
            "neighbourhood_cleansed",
            "total_listings",
            f"{exact.mean('prices')} AS avg_price",
        )
        .selectExpr(
            "*",
            f"row_number() {over(SNAPSHOT_KEY, 'avg_price DESC, neighbourhood_cleansed')} AS price_rank",
        )
        .filter(f"price_rank <= {limit:d}")
    )


def clip_prices_until_stable(
    calendar: DataFrame, *, num_stddevs: float = 3.0
) -> DataFrame:
    """Sigma-clip each snapshot's log prices until convergence and summarise the remaining prices.

    One pass is not enough because extreme outliers inflate the standard deviation and mask milder ones.
    The retained prices always form an interval, so the calendar is scanned once into counts per price,
    and each iteration only narrows the intervals of snapshots that have not converged.
    """
    if num_stddevs < 1:
        raise ValueError("Clipping at less than one deviation could drop every price")
    price_counts = materialized(
        count_by(calendar.filter("price > 0"), *SNAPSHOT_KEY, "price"), "price-counts"
    )
    remaining = price_counts.selectExpr("*", "CAST(NULL AS BIGINT) AS all_rows")
    converged_stats = []
    for iteration in count():
        stats = materialized(
            _compute_log_price_stats(remaining, num_stddevs), "price-spread"
        )
        converged_stats.append(
            stats.filter("stable").selectExpr("*", f"{iteration} AS rounds")
        )
        if stats.filter("NOT stable").isEmpty():
            break
        remaining = (
            LookupTable(stats.filter("NOT stable"))
            .attach(price_counts, SNAPSHOT_KEY, spread_by=["price"])
            .filter(
                "price BETWEEN min_price AND max_price AND abs(ln(price) - centre) <= reach"
            )
            .select(*remaining.columns)
        )
    return stacked(converged_stats).selectExpr(
        *SNAPSHOT_KEY,
        "rounds",
        "kept_rows",
        "all_rows - kept_rows AS dropped_rows",
        "min_price",
        "max_price",
        "avg_price",
    )


def _compute_log_price_stats(price_counts: DataFrame, num_stddevs: float) -> DataFrame:
    log_means = price_counts.groupBy(*SNAPSHOT_KEY).agg(
        *named_columns(centre="sum(copies * ln(price)) / sum(copies)")
    )
    within_threshold = (
        "greatest(centre - ln(min_price), ln(max_price) - centre) <= reach"
    )
    return (
        LookupTable(log_means)
        .attach(price_counts, SNAPSHOT_KEY, spread_by=["price"])
        .groupBy(*SNAPSHOT_KEY, "centre")
        .agg(
            *named_columns(
                all_rows=f"coalesce(max(all_rows), {ROW_COUNT})",
                kept_rows=ROW_COUNT,
                min_price="min(price)",
                max_price="max(price)",
                avg_price="sum(copies * price) / sum(copies)",
                reach=f"{num_stddevs + _BOUNDARY_TOLERANCE}D * sqrt(sum(copies * pow(ln(price) - centre, 2)) / sum(copies))",
            )
        )
        .selectExpr("*", f"min_price = max_price OR {within_threshold} AS stable")
    )

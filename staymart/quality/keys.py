"""Data quality checks for cleaned tables: duplicate keys, orphan rows and calendar gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.operators import nights
from staymart.operators.entities import LISTING_KEY, key_by_listing, one_row_per_listing
from staymart.operators.tallies import ensure_counts
from staymart.schemas import SNAPSHOT_KEY, Dataset


def duplicate_key_audit(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows with null keys, duplicate keys and keys with conflicting values per snapshot.

    Rows are compared by a 64-bit hash to avoid shuffling long text columns.
    """
    value_columns = [f"`{name}`" for name in dataset.columns if name not in dataset.key]
    # xxhash64 skips nulls, so null flags are needed to distinguish (value, NULL) from (NULL, value).
    row_hash = f"xxhash64({', '.join(f'{column}, isnull({column})' for column in value_columns)})"
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in dataset.key)
    return (
        rows.selectExpr(*SNAPSHOT_KEY, *dataset.key, f"{row_hash} AS fingerprint")
        .groupBy(*SNAPSHOT_KEY, *dataset.key)
        .agg(
            *named_columns(
                keyed=has_key,
                copies="count(*)",
                conflicting="min(fingerprint) != max(fingerprint)",
            )
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *named_columns(
                row_count="sum(copies)",
                keyless_rows="sum(if(keyed, 0, copies))",
                distinct_keys="count_if(keyed)",
                repeated_keys="count_if(keyed AND copies > 1)",
                conflicting_keys="count_if(keyed AND conflicting)",
                max_rows_per_key="max(if(keyed, copies, 0))",
            )
        )
    )


def orphan_listing_audit(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the listing IDs that a join within their snapshot would drop, with the reason.

    All three inputs may be pre-aggregated counts.
    """
    key = nights.LISTING_CALENDAR_KEY
    listing_references = (
        ensure_counts(listings)
        .selectExpr(*SNAPSHOT_KEY, "id AS listing_id", "copies AS listing_rows")
        .unionByName(
            ensure_counts(calendar).selectExpr(
                *key, "copies AS calendar_rows", "price"
            ),
            True,
        )
        .unionByName(
            ensure_counts(reviews).selectExpr(*key, "copies AS review_rows"), True
        )
    )
    count_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("listing_rows", "calendar_rows", "review_rows")
    }
    problem_expr = """CASE WHEN listing_rows = 0 THEN 'no_listing' WHEN calendar_rows = 0 THEN 'no_calendar'
                      WHEN NOT priced THEN 'no_price' END"""
    return (
        listing_references.filter("listing_id IS NOT NULL")
        .groupBy(*key)
        .agg(*named_columns(**count_exprs, priced="count_if(price > 0) > 0"))
        .selectExpr(*key, f"{problem_expr} AS problem", *count_exprs)
        .filter("problem IS NOT NULL")
    )


def review_count_reconciliation(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile each listing's declared review count with the reviews in the same snapshot."""
    review_counts = (
        key_by_listing(reviews)
        .groupBy(*LISTING_KEY)
        .agg(
            *named_columns(
                review_rows="count(review_id)",
                distinct_reviews="count(DISTINCT review_id)",
            )
        )
    )
    return (
        one_row_per_listing(listings, "number_of_reviews")
        .join(review_counts, list(LISTING_KEY), "left")
        .selectExpr(
            *LISTING_KEY,
            "number_of_reviews AS declared_reviews",
            "coalesce(review_rows, 0) AS review_rows",
            "coalesce(distinct_reviews, 0) AS distinct_reviews",
        )
        .selectExpr("*", "declared_reviews - distinct_reviews AS difference")
    )


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Find missing date ranges between each listing's first and last night in a snapshot."""
    key = nights.LISTING_CALENDAR_KEY
    return (
        nights.find_consecutive_runs(
            nights.build_month_masks(calendar, mask="true"), key
        )
        .selectExpr(
            *key,
            "date_add(run_end, 1) AS gap_start",
            f"date_sub(lead(run_start) {over(key, 'run_start')}, 1) AS gap_end",
        )
        .filter("gap_end IS NOT NULL")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS missing_nights")
    )

"""Review seasonality, guest loyalty and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import month_label, named_columns, over
from staymart.operators.entities import one_row_per_review


def review_seasonality(reviews: DataFrame) -> DataFrame:
    """Count reviews per city and month, compared with the prior year and the trailing twelve-month mean.

    Reviews are deduplicated across snapshots. Months without reviews are zero-filled.
    """
    city_window = over(["city"], "month")
    trailing_window = over(
        ["city"], "month", "ROWS BETWEEN 11 PRECEDING AND CURRENT ROW"
    )
    return (
        one_row_per_review(reviews, "city", "review_date")
        .filter("review_date IS NOT NULL")
        .groupBy("city", *named_columns(month="trunc(review_date, 'MM')"))
        .agg(*named_columns(reviews="count(*)"))
        .selectExpr(
            "*",
            f"coalesce(int(months_between(lead(month) {city_window}, month)), 1) AS until_next",
        )
        .selectExpr("*", "explode(sequence(0, until_next - 1)) AS step")
        .selectExpr(
            "city",
            "add_months(month, step) AS month",
            "if(step = 0, reviews, 0) AS reviews",
        )
        .selectExpr(
            "city",
            f"{month_label('month')} AS review_month",
            "reviews",
            f"lag(reviews, 12) {city_window} AS reviews_year_before",
            f"if(count(*) {trailing_window} = 12, try_divide(reviews, avg(reviews) {trailing_window}), NULL)"
            " AS seasonal_index",
        )
    )


def guest_histories(reviews: DataFrame) -> DataFrame:
    """Count each guest's dated reviews, distinct listings and cities, and collect their sorted review ``days``.

    ``days`` is deduplicated, so the date range bounds its size even for a hot key with a third of all reviews.
    """
    return (
        one_row_per_review(reviews, "reviewer_id", "review_date", "listing_id", "city")
        .filter("reviewer_id IS NOT NULL AND review_date IS NOT NULL")
        .groupBy("reviewer_id")
        .agg(
            *named_columns(
                reviews="count(*)",
                listings="count(DISTINCT listing_id)",
                cities="bigint(size(collect_set(city)))",
                first_review="min(review_date)",
                last_review="max(review_date)",
                days="sort_array(collect_set(review_date))",
            )
        )
    )


def reviewer_loyalty_profiles(reviews: DataFrame) -> DataFrame:
    """Profile guests with two or more reviews: listing and city counts, and median and maximum gap between reviews."""
    gaps = "sort_array(transform(slice(days, 2, size(days)), (day, index) -> datediff(day, days[index])))"
    # Each extra same-day review adds a zero gap. These sort first but are not stored, so offset the rank.
    median_low, median_high = (
        f"coalesce(get(gaps, int(greatest({rank} - (reviews - size(days)), 0)) - 1), 0)"
        for rank in ("reviews div 2", "(reviews + 1) div 2")
    )
    return (
        guest_histories(reviews)
        .filter("reviews > 1")
        .selectExpr("*", f"{gaps} AS gaps")
        .selectExpr(
            "*",
            f"({median_low} + {median_high}) / 2 AS median_gap_days",
            "coalesce(array_max(gaps), 0) AS max_gap_days",
        )
        .drop("days", "gaps")
    )


def reviewer_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Group guests into cohorts by first review year and compute the share who review in each year since."""
    return (
        reviews.filter("reviewer_id IS NOT NULL AND review_date IS NOT NULL")
        .groupBy("reviewer_id")
        .agg(*named_columns(years="collect_set(year(review_date))"))
        .selectExpr("array_min(years) AS cohort_year", "explode(years) AS active_year")
        .groupBy("cohort_year", *named_columns(years_since="active_year - cohort_year"))
        .agg(*named_columns(active_reviewers="count(*)"))
        .selectExpr(
            "*", f"max(active_reviewers) {over(['cohort_year'])} AS cohort_size"
        )
        .selectExpr("*", "active_reviewers / cohort_size AS retention")
    )

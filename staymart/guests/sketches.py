"""Approximate guest counts from fixed-size sketches, which avoid shuffling every guest id."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns

# 2 ** 14 registers take 16 kB and give a standard error of 0.8 %.
LOG2_REGISTERS = 14

_HAS_REVIEWER_AND_DATE = "reviewer_id IS NOT NULL AND review_date IS NOT NULL"


def reviewer_sketches(reviews: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of guests per city, snapshot and review year. A new snapshot only appends rows."""
    return (
        reviews.filter(_HAS_REVIEWER_AND_DATE)
        .groupBy(
            "city", "snapshot_date", *named_columns(review_year="year(review_date)")
        )
        .agg(
            *named_columns(
                review_rows="count(*)",
                sketch=f"hll_sketch_agg(reviewer_id, {LOG2_REGISTERS})",
            )
        )
    )


def distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per city and year. Total rows have a null city, a null year or both."""
    return (
        sketches.cube("city", "review_year")
        .agg(
            *named_columns(
                review_rows="sum(review_rows)",
                reviewers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .filter("review_rows > 0")
    )


def frequent_reviewers(reviews: DataFrame, *, min_share: float = 0.002) -> DataFrame:
    """Return every guest with at least ``min_share`` of a city's review rows, and none with less than half that.

    A frequent-items sketch that tracks m ids has an error of at most 3.5 / m of the rows. It is sized to keep
    the error below a quarter of ``min_share``, and the threshold is three quarters of ``min_share``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        reviews.filter(_HAS_REVIEWER_AND_DATE)
        .groupBy("city")
        .agg(
            *named_columns(
                city_rows="count(*)",
                leaders=f"approx_top_k(reviewer_id, {top_k}, {max_items_tracked})",
            )
        )
        .selectExpr(
            "city", "inline(leaders) AS (reviewer_id, estimated_rows)", "city_rows"
        )
        .filter(f"estimated_rows >= {0.75 * min_share}D * city_rows")
    )

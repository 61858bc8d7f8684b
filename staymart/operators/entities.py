"""Deduplication of repeated and conflicting rows to one row per listing, review or snapshot.

Conflicts are resolved by taking the minimum non-null value of each column. This is independent of row
order and lets Spark partially aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.schemas import SNAPSHOT_KEY

LISTING_KEY = (*SNAPSHOT_KEY, "id")


def one_row_per_listing(listings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per city, snapshot and non-null listing id, with the given columns."""
    return _min_values_by_key(listings, LISTING_KEY, columns)


def one_row_per_review(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null review id across all snapshots, with the given columns."""
    return _min_values_by_key(reviews, ("id",), columns)


def key_by_listing(facts: DataFrame) -> DataFrame:
    """Rename ``listing_id`` to ``id`` in calendar or review rows. A review's own id becomes ``review_id``."""
    return facts.withColumnRenamed("id", "review_id").withColumnRenamed(
        "listing_id", "id"
    )


def with_adjacent_snapshots(summary: DataFrame) -> DataFrame:
    """Add the ``previous_snapshot`` and ``next_snapshot`` dates within each city. Intended for small summaries."""
    previous_window = over(
        ["city"],
        "unix_date(snapshot_date)",
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    next_window = over(
        ["city"],
        "unix_date(snapshot_date) DESC",
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    return summary.selectExpr(
        "*",
        f"max(snapshot_date) {previous_window} AS previous_snapshot",
        f"min(snapshot_date) {next_window} AS next_snapshot",
    )


def _min_values_by_key(
    df: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...]
) -> DataFrame:
    return (
        df.filter("id IS NOT NULL")
        .groupBy(*keys)
        .agg(*named_columns(**{name: f"min({name})" for name in columns}))
    )

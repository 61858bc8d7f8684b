"""Jobs that run the guest reports on the input tables of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.guests import activity, sketches
from staymart.schemas import SNAPSHOT_KEY
from staymart.sources import inputs, storage, tables


def review_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly reviews per city, with the prior-year count and a seasonal index."""
    return activity.review_seasonality(
        inputs.reviews(spark, data_dir, "id", "city", "review_date")
    )


def reviewer_loyalty_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each returning guest's review, listing and city counts and the gaps between their reviews."""
    reviews = inputs.reviews(
        spark, data_dir, "id", "reviewer_id", "review_date", "listing_id", "city"
    )
    return activity.reviewer_loyalty_profiles(reviews)


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly guest retention for cohorts defined by first review year."""
    return activity.reviewer_cohort_retention(
        inputs.reviews(spark, data_dir, "reviewer_id", "review_date")
    )


def distinct_reviewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add these snapshots to the stored guest sketches, then estimate distinct guests across all sketches."""
    reviews = inputs.reviews(
        spark, data_dir, *SNAPSHOT_KEY, "reviewer_id", "review_date"
    )
    sketch_dir = f"{storage.resolve_output_folder(spark, output_dir, 'guests')}/reviewer_sketches"
    return sketches.distinct_reviewers(
        tables.write_and_read_partitioned(
            sketches.reviewer_sketches(reviews), sketch_dir
        )
    )


def frequent_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the guests who account for a significant share of a city's reviews."""
    return sketches.frequent_reviewers(
        inputs.reviews(spark, data_dir, "city", "reviewer_id", "review_date")
    )

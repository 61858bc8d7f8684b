"""Jobs that clean the input tables of a data directory, in full or one rule at a time.

The trace jobs list raw values next to their cleaned values, which helps validate a new source.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.cleaning.tables import clean
from staymart.functions import cells
from staymart.functions.expressions import named_columns
from staymart.operators.combine import stacked
from staymart.schemas import CALENDAR, LISTINGS, REVIEWS, SNAPSHOT_KEY, Kind
from staymart.sources import inputs


def clean_listings(
    spark: SparkSession, data_dir: str, processed_date: datetime.date | None = None
) -> DataFrame:
    """Clean and cast all 79 listing columns and add the processing date."""
    return clean(
        inputs.raw(spark, data_dir, LISTINGS), LISTINGS, processed_date=processed_date
    )


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the calendar's dates and prices and normalize its availability flags."""
    return clean(inputs.raw(spark, data_dir, CALENDAR), CALENDAR)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse review dates, strip URLs from the text and collapse it to one line."""
    return clean(inputs.raw(spark, data_dir, REVIEWS), REVIEWS)


def clean_comment_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment at three cleaning stages, the last for consumers that expect doubled quotes."""
    return (
        comments_without_urls(spark, data_dir)
        .selectExpr(
            "id",
            "comments AS without_urls",
            f"{cells.normalize_whitespace('comments')} AS cleaned",
        )
        .selectExpr("*", f"{cells.quotes_doubled('cleaned')} AS quotes_doubled")
    )


def comments_without_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs from each comment, preserving all other text and line breaks."""
    reviews = inputs.raw(spark, data_dir, REVIEWS)
    return reviews.selectExpr(
        *SNAPSHOT_KEY, "id", f"{cells.without_urls('comments')} AS comments"
    )


def normalize_review_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tokens in the raw reviews with null, leaving other values unchanged."""
    normalized_exprs = {
        column: cells.without_tokens(f"`{column}`") for column in REVIEWS.cells
    }
    return inputs.raw(spark, data_dir, REVIEWS).select(
        *named_columns(**normalized_exprs), *SNAPSHOT_KEY
    )


def rename_review_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw review columns to match the published table, for side-by-side comparison."""
    return inputs.raw(spark, data_dir, REVIEWS).withColumnsRenamed(
        dict(REVIEWS.renames)
    )


def listing_timestamps(
    spark: SparkSession, data_dir: str, processed_date: datetime.date | None = None
) -> DataFrame:
    """Return the scrape date and processing date of each listing row."""
    columns = [*SNAPSHOT_KEY, "id", "last_scraped", "processed_date"]
    return clean(
        inputs.raw(spark, data_dir, LISTINGS),
        LISTINGS,
        columns,
        processed_date=processed_date,
    )


def trace_text_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw text value with its cleaned value. Texts rarely repeat, so they are not aggregated."""
    return _with_cleaned_values(_unpivot_cells(spark, data_dir, Kind.TEXT), Kind.TEXT)


def trace_price_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the price columns with its cleaned value."""
    return _trace_rules(spark, data_dir, Kind.PRICE)


def trace_number_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the number and integer columns with its cleaned value."""
    return _trace_rules(spark, data_dir, Kind.NUMBER, Kind.INTEGER)


def trace_flag_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw availability flag with its cleaned value."""
    return _trace_rules(spark, data_dir, Kind.FLAG)


def trace_date_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the date columns with its cleaned value."""
    return _trace_rules(spark, data_dir, Kind.DATE)


def _trace_rules(spark: SparkSession, data_dir: str, *kinds: Kind) -> DataFrame:
    values = _unpivot_cells(spark, data_dir, *kinds)
    return _with_cleaned_values(
        values.groupBy(*values.columns).agg(*named_columns(cells="count(*)")), *kinds
    )


def _unpivot_cells(spark: SparkSession, data_dir: str, *kinds: Kind) -> DataFrame:
    return stacked(
        raw_df.unpivot(
            named_columns(dataset=f"'{dataset.name}'", kind=f"'{kind.value}'"),
            columns,
            "column_name",
            "raw_value",
        )
        for dataset, raw_df in inputs.read_raw_tables(spark, data_dir).items()
        for kind in kinds
        if (
            columns := [
                column for column in dataset.cells if dataset.cells[column] is kind
            ]
        )
    )


def _with_cleaned_values(values: DataFrame, *kinds: Kind) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{kind.value}' THEN {cells.clean_cell('raw_value', kind)}"
        for kind in kinds
    )
    return values.selectExpr(
        "* EXCEPT (kind)", f"CASE kind {when_clauses} END AS value"
    )

"""Running the eleven standard analyses as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import over
from staymart.market import analyses
from staymart.operators.combine import stacked
from staymart.operators.tallies import count_by
from staymart.schemas import DATASETS
from staymart.session import run_concurrently
from staymart.sources import storage
from staymart.sources.catalog import Database

# Each analysis and the tables it takes. "prices" is the calendar as a tally of listing and price.
ANALYSES = {
    analyses.price_by_room_and_neighbourhood: ("listings", "prices"),
    analyses.daily_availability: ("calendar",),
    analyses.most_reviewed_listings: ("listings", "prices", "reviews"),
    analyses.most_active_reviewers: ("reviews",),
    analyses.property_types_by_neighbourhood: ("listings",),
    analyses.price_by_capacity_and_room: ("listings", "prices"),
    analyses.least_reviewed_listings: ("listings", "prices"),
    analyses.multi_listing_hosts: ("listings", "prices"),
    analyses.market_overview: ("listings", "prices"),
    analyses.priciest_neighbourhoods: ("listings", "prices"),
    analyses.monthly_review_volume: ("reviews",),
}
ANALYSIS_NAMES = tuple(analysis.__name__ for analysis in ANALYSES)

# A result's headline figure is the first of these columns that it has.
PRIMARY_METRIC_COLUMNS = (
    "avg_price",
    "avg_price_per_host",
    "pct_available",
    "num_reviews",
    "total_listings",
    "total_reviews",
)


def run_analyses(
    database: Database, folder: str, *, where: str = "true"
) -> dict[str, DataFrame]:
    """Run the analyses on the registered tables and store each result under ``{folder}/{name}``.

    ``where`` narrows all three tables by city or snapshot. Stored rows keep their order in ``row_order``.
    The seven price analyses share one pass over the calendar.
    """
    tables = {
        dataset.name: database.table(dataset).filter(where) for dataset in DATASETS
    }
    tables["prices"] = storage.materialized(
        count_by(tables["calendar"], "listing_id", "price"), "listing-prices"
    )

    def deliver(analysis) -> DataFrame:
        result = analysis(*(tables[name] for name in ANALYSES[analysis]))
        in_order = result.selectExpr("*", "monotonically_increasing_id() AS row_order")
        return storage.write_and_read(in_order, f"{folder}/{analysis.__name__}")

    return dict(
        zip(ANALYSIS_NAMES, run_concurrently(database.spark, deliver, ANALYSES))
    )


def extract_primary_metrics(results: dict[str, DataFrame]) -> DataFrame:
    """Every row of every result, reduced to its analysis, its position and its headline ``measure``."""
    figures = stacked(
        rows.selectExpr(
            f"'{name}' AS analysis",
            "row_order",
            f"double({_get_primary_metric_column(rows)}) AS measure",
        )
        for name, rows in results.items()
    )
    return figures.selectExpr(
        "analysis",
        f"row_number() {over(['analysis'], 'row_order')} AS position",
        "measure",
    )


def _get_primary_metric_column(result: DataFrame) -> str:
    return next(column for column in PRIMARY_METRIC_COLUMNS if column in result.columns)

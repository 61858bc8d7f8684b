"""Jobs that train and score the models on the input tables in a data directory.

Each job writes its model, its predictions and an ``error`` table comparing it with a naive baseline
under ``output_dir``, which defaults to a new directory in shared scratch storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staymart.models import (
    guest_segments,
    listing_price,
    night_occupancy,
    review_demand,
)
from staymart.operators.entities import LISTING_KEY
from staymart.operators.nights import LISTING_CALENDAR_KEY, NIGHT_KEY
from staymart.sources import inputs, storage

log = logging.getLogger(__name__)


def predict_listing_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a nightly price for every listing with a model trained on advertised prices."""
    folder = (
        f"{storage.resolve_output_folder(spark, output_dir, 'models')}/listing_price"
    )
    listings = inputs.listings(spark, data_dir, "price", *listing_price.ATTRIBUTES)
    examples = storage.materialized(
        listing_price.build_examples(listings), "price-examples"
    )
    output_cols = (*LISTING_KEY, "held_out", "price")
    if not listing_price.train(examples, folder):
        return examples.selectExpr(*output_cols, "double(NULL) AS predicted_price")
    predictions = listing_price.predict(examples, folder).select(
        *output_cols, "predicted_price"
    )
    predictions = storage.write_and_read(predictions, f"{folder}/predictions")
    _report_error(listing_price.held_out_error(predictions), folder)
    return predictions


def predict_night_occupancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each night in a city's latest snapshot is closed, from earlier snapshots."""
    folder = (
        f"{storage.resolve_output_folder(spark, output_dir, 'models')}/night_occupancy"
    )
    months = night_occupancy.listing_months(
        inputs.read_calendar_months(
            spark, data_dir, *LISTING_CALENDAR_KEY, "available"
        ),
        inputs.listings(spark, data_dir, "room_type"),
    )
    nights = night_occupancy.examples(storage.materialized(months, "listing-months"))
    if not night_occupancy.train(nights, folder):
        return nights.filter("newest").selectExpr(
            *NIGHT_KEY, "closed", "double(NULL) AS p_closed"
        )
    predictions = storage.write_and_read(
        night_occupancy.predict(nights, folder), f"{folder}/predictions"
    )
    _report_error(night_occupancy.prediction_error(predictions), folder)
    return predictions.drop("base_rate")


def forecast_review_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each city's monthly review forecast, holding out the last twelve months."""
    folder = (
        f"{storage.resolve_output_folder(spark, output_dir, 'models')}/review_demand"
    )
    reviews = inputs.reviews(spark, data_dir)
    forecasts = storage.write_and_read(
        review_demand.forecast_review_demand(reviews), f"{folder}/predictions"
    )
    _report_error(review_demand.forecast_error(forecasts), folder)
    return forecasts


def segment_guests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each guest a loyalty segment based on the frequency, recency and diversity of their reviews."""
    folder = (
        f"{storage.resolve_output_folder(spark, output_dir, 'models')}/guest_segments"
    )
    guests = guest_segments.guest_behaviour(inputs.reviews(spark, data_dir))
    return guest_segments.segment_guests(
        storage.materialized(guests, "guest-habits"), folder
    )


def _report_error(metrics: DataFrame, folder: str) -> None:
    log.info(
        "Error of the model in %s: %s",
        folder,
        storage.write_and_read(metrics, f"{folder}/error").first().asDict(),
    )

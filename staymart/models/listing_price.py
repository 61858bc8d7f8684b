"""Nightly price prediction from a listing's attributes and location.

The log price is modelled as the log of the city median, plus a ridge regression on the listing's attributes,
plus a location effect. The last two are fitted on each other's residuals in two backfitting rounds. City and
neighbourhood effects are joined from lookup tables, so the regression stays small at any cardinality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from staymart.functions.amenities import parse_amenities
from staymart.functions.expressions import named_columns, over
from staymart.models.features import build_variance_selector, with_features
from staymart.operators.entities import one_row_per_listing
from staymart.operators.quantiles import compute_medians
from staymart.operators.skew import LookupTable
from staymart.sources import storage

ATTRIBUTES = (
    "neighbourhood_cleansed",
    "room_type",
    "property_type",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "amenities",
    "review_scores_rating",
)

# Shrinkage pseudo-counts: each effect is estimated as if this many extra examples had zero effect.
_ATTRIBUTE_DAMPING = 25
_CITY_DAMPING = 5
_AREA_DAMPING = 2

# Room type and capacity are the strongest predictors. Scaling them up reduces their effective ridge penalty.
_CATEGORY_WEIGHT = 4

_AREA = ["city", "neighbourhood_cleansed"]
_TOKENS = f"""concat(array_repeat('room ' || room_type, {_CATEGORY_WEIGHT}), array('property ' || property_type),
    coalesce(amenities, array()))"""


@dataclass(frozen=True)
class ClipLimits:
    """Clipping thresholds that limit the influence of likely data entry errors without dropping the listing.

    ``label`` bounds the log price's distance from its city's median, and ``residual`` bounds the log error
    attributed to location. Train and predict with the same limits; ``math.inf`` disables a limit.
    """

    label: float = 2.0
    residual: float = 1.0
    guests: float = 32
    rooms: float = 16


def build_examples(listings: DataFrame) -> DataFrame:
    """Build one example per listing and snapshot. Ids ending in 0 or 5 are ``held_out`` in every snapshot."""
    return one_row_per_listing(listings, "price", *ATTRIBUTES).selectExpr(
        "* EXCEPT (amenities, price)",
        f"{parse_amenities('amenities')} AS amenities",
        "right(id, 1) IN ('0', '5') AS held_out",
        "if(price > 0, price, NULL) AS price",
    )


def train(
    examples: DataFrame, model_dir: str, limits: ClipLimits = ClipLimits()
) -> bool:
    """Fit and save the model on priced examples that are not held out. Return False if there are none."""
    train_df = examples.filter("NOT held_out AND price IS NOT NULL")
    city_levels = compute_medians(train_df, ["city"], "price").selectExpr(
        "city", "n", "ln(median) AS city_level"
    )
    cities = storage.write_and_read(city_levels, f"{model_dir}/cities")
    (train_size,) = cities.selectExpr("sum(n)").first()
    if not train_size:
        return False
    label_expr = f"{_clip('ln(price) - city_level', limits.label)} AS above_city"
    train_df = _encode_features(
        LookupTable(cities).attach(train_df, ["city"], spread_by=["id"]), limits
    )
    train_df = storage.materialized(
        train_df.selectExpr("id", *_AREA, "all_features", label_expr), "price-examples"
    )
    regression = LinearRegression(
        solver="normal", standardization=False, regParam=_ATTRIBUTE_DAMPING / train_size
    )
    estimator = Pipeline(stages=[build_variance_selector(train_df), regression])

    model = estimator.fit(train_df.selectExpr("all_features", "above_city AS label"))
    with_location = _with_location_effect(
        train_df, _location_effects(model.transform(train_df), limits)
    )
    model = estimator.fit(
        with_location.selectExpr("all_features", "above_city - place AS label")
    )
    model.write().overwrite().save(f"{model_dir}/regression")
    storage.write_and_read(
        _location_effects(model.transform(train_df), limits), f"{model_dir}/places"
    )
    return True


def predict(
    examples: DataFrame, model_dir: str, limits: ClipLimits = ClipLimits()
) -> DataFrame:
    """Add the saved model's ``predicted_price``, rounded to cents. Unseen cities use the average city level."""
    read_parquet = examples.sparkSession.read.parquet
    cities = read_parquet(f"{model_dir}/cities")
    average_level = cities.selectExpr("sum(n * city_level) / sum(n)").scalar()
    scored = PipelineModel.load(f"{model_dir}/regression").transform(
        _encode_features(examples, limits)
    )
    log_price = "least(city_level + prediction + place, 700)"
    return (
        LookupTable(cities)
        .attach(
            _with_location_effect(scored, read_parquet(f"{model_dir}/places")),
            ["city"],
            spread_by=["id"],
            how="left",
        )
        .withColumn("city_level", coalesce("city_level", average_level))
        .selectExpr(
            *examples.columns,
            f"greatest(round(exp({log_price}), 2), 0.01D) AS predicted_price",
        )
    )


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Compute the held-out median absolute log error of the model and of a training-median baseline."""
    baseline_price = (
        predictions.filter("NOT held_out")
        .selectExpr("percentile_approx(price, 0.5)")
        .scalar()
    )
    return (
        predictions.filter("held_out AND price IS NOT NULL")
        .withColumn("guess", baseline_price)
        .selectExpr(
            "count(*) AS held_out_listings",
            "percentile_approx(abs(ln(predicted_price / price)), 0.5) AS model_error",
            "percentile_approx(abs(ln(guess / price)), 0.5) AS baseline_error",
        )
    )


def _encode_features(df: DataFrame, limits: ClipLimits) -> DataFrame:
    """Add the feature vector, imputing typical values for missing capacity and room counts."""
    numeric_exprs = (
        f"{_CATEGORY_WEIGHT} * ln(if(accommodates > 0, {_clip('accommodates', limits.guests)}, 3))",
        f"log1p(if(bedrooms >= 0, {_clip('bedrooms', limits.rooms)}, 1))",
        f"log1p(if(bathrooms >= 0, {_clip('bathrooms', limits.rooms)}, 1))",
        "if(review_scores_rating > 0, least(review_scores_rating, 5) - 4.5, 0)",
    )
    return with_features(df, _TOKENS, numeric_exprs, buckets=256)


def _location_effects(scored: DataFrame, limits: ClipLimits) -> DataFrame:
    """Estimate additive city and neighbourhood effects as mean residuals shrunk towards zero."""
    city_window = over(["city"])
    return (
        scored.groupBy(_AREA)
        .agg(
            *named_columns(
                size="count(*)",
                residual=f"sum({_clip('above_city - prediction', limits.residual)})",
            )
        )
        .selectExpr(
            "*",
            f"sum(residual) {city_window} / (sum(size) {city_window} + {_CITY_DAMPING}) AS city_effect",
        )
        .selectExpr(
            *_AREA,
            "city_effect",
            f"(residual - size * city_effect) / (size + {_AREA_DAMPING}) AS area_effect",
        )
    )


def _with_location_effect(df: DataFrame, location_effects: DataFrame) -> DataFrame:
    area_lookup = LookupTable(location_effects)
    city_lookup = LookupTable(
        area_lookup.table.groupBy("city").agg(
            *named_columns(city_effect="max(city_effect)")
        )
    )
    df = area_lookup.attach(df, _AREA, spread_by=["id"], how="left").drop("city_effect")
    df = city_lookup.attach(df, ["city"], spread_by=["id"], how="left")
    return df.selectExpr(
        "*", "coalesce(city_effect, 0) + coalesce(area_effect, 0) AS place"
    )


def _clip(expr: str, limit: float) -> str:
    return f"greatest(least({expr}, double('{limit}')), -double('{limit}'))"

"""Prediction of closed nights in each city's latest snapshot, without using its availability flags.

The model is a logistic regression on lead time, the night's last observed state, the listing's historical
closed rate, a weekend flag and the room type. All features have low cardinality, so nights are pre-aggregated
by feature combination, and the model is fitted and scored on those combinations instead of the full calendar.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.models.features import build_variance_selector, with_features
from staymart.operators.entities import one_row_per_listing
from staymart.operators.nights import (
    EXPLODE_DAYS,
    LISTING_CALENDAR_KEY,
    NIGHT_KEY,
    build_availability_masks,
)
from staymart.operators.skew import LookupTable
from staymart.sources import storage

_FEATURE_COLUMNS = ("last_state", "horizon", "weekend", "habit", "room_type")

# Each previous state (open, closed or unseen) gets its own intercept and horizon slope.
_NUMERIC_FEATURES = (
    "last_state = 'open'",
    "last_state = 'closed'",
    *(
        f"if(last_state = '{state}', horizon, 0)"
        for state in ("open", "closed", "unseen")
    ),
    "habit_known",
    "if(last_state = 'unseen', habit_known, 0)",
    "weekend",
)


def listing_months(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Build monthly bitmasks per listing and snapshot, enriched with history from earlier snapshots.

    ``past_habit`` is the listing's closed rate in earlier snapshots. ``other_months`` is its closed rate
    in the rest of this snapshot; it is a fallback for missing history in training, never in scoring.
    """
    listing_key = ["city", "listing_id"]
    month_window = over([*listing_key, "month"], "snapshot_date")
    history_window = over(
        listing_key,
        "unix_date(snapshot_date)",
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    snapshot_window = over(LISTING_CALENDAR_KEY)
    n_closed = "bit_count(closed)"
    n_known = "bit_count(open | closed)"
    room_types = one_row_per_listing(listings, "room_type").withColumnRenamed(
        "id", "listing_id"
    )
    return (
        build_availability_masks(calendar)
        .selectExpr(
            "*",
            f"try_divide(sum({n_closed}) {history_window}, sum({n_known}) {history_window}) AS past_habit",
        )
        .selectExpr(
            "*",
            f"try_divide(sum({n_closed}) {snapshot_window} - {n_closed}, sum({n_known}) {snapshot_window} - {n_known}) AS other_months",
            f"lag(open) {month_window} AS open_before",
            f"lag(closed) {month_window} AS closed_before",
        )
        .join(room_types, list(LISTING_CALENDAR_KEY), "left")
    )


def examples(months: DataFrame) -> DataFrame:
    """Return one row of features per open or closed night. ``newest`` flags the nights to predict."""
    latest_snapshots = LookupTable(
        months.groupBy("city").agg(*named_columns(newest_snapshot="max(snapshot_date)"))
    )
    last_state = """CASE WHEN getbit(open_before, day) = 1 THEN 'open'
                         WHEN getbit(closed_before, day) = 1 THEN 'closed' ELSE 'unseen' END"""
    return (
        latest_snapshots.attach(months, ["city"], spread_by=["listing_id"])
        .selectExpr("*", "snapshot_date = newest_snapshot AS newest")
        .selectExpr(
            "*",
            "rint(10 * coalesce(past_habit, if(newest, NULL, other_months))) / 10 AS habit",
        )
        .selectExpr("*", EXPLODE_DAYS)
        .filter("getbit(open | closed, day) = 1")
        .selectExpr("*", "date_add(month, day) AS calendar_date")
        .selectExpr(
            *NIGHT_KEY,
            "newest",
            "getbit(closed, day) = 1 AS closed",
            f"{last_state} AS last_state",
            "int(sqrt(greatest(datediff(calendar_date, snapshot_date), 0))) AS horizon",
            "weekday(calendar_date) IN (4, 5) AS weekend",
            "habit",
            "room_type",
        )
    )


def train(nights: DataFrame, model_dir: str) -> bool:
    """Fit and save the model on all nights not flagged ``newest``. Return False if there are none."""
    counts = (
        nights.filter("NOT newest")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(*named_columns(nights="count(*)", label="avg(int(closed))"))
    )
    counts = storage.write_and_read(counts, f"{model_dir}/counts")
    base_rate = _closed_share(counts)
    if base_rate is None:
        return False
    train_df = _encode_features(counts, base_rate)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="nights", regParam=1e-3, tol=1e-3
    )
    model = Pipeline(stages=[build_variance_selector(train_df), regression]).fit(
        train_df
    )
    model.write().overwrite().save(f"{model_dir}/regression")
    return True


def predict(nights: DataFrame, model_dir: str) -> DataFrame:
    """Score the ``newest`` nights with the saved model, adding ``p_closed`` and the training ``base_rate``."""
    base_rate = _closed_share(nights.sparkSession.read.parquet(f"{model_dir}/counts"))
    model = PipelineModel.load(f"{model_dir}/regression")
    test_df = nights.filter("newest").selectExpr(
        *NIGHT_KEY, "closed", f"struct({', '.join(_FEATURE_COLUMNS)}) AS traits"
    )
    scores = model.transform(
        _encode_features(
            test_df.select("traits").distinct().select("traits", "traits.*"), base_rate
        )
    )
    scored = LookupTable(scores.select("traits", "prediction")).attach(
        test_df, ["traits"], spread_by=["listing_id"]
    )
    return scored.selectExpr(
        *NIGHT_KEY, "closed", "prediction AS p_closed", f"{base_rate}D AS base_rate"
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score (mean squared error) of ``p_closed`` and of a base-rate baseline."""
    return predictions.selectExpr(
        "count(*) AS nights",
        "avg(pow(p_closed - int(closed), 2)) AS model_error",
        "avg(pow(base_rate - int(closed), 2)) AS baseline_error",
    )


def _closed_share(counts: DataFrame) -> float | None:
    return counts.selectExpr("sum(label * nights) / sum(nights)").first()[0]


def _encode_features(df: DataFrame, base_rate: float) -> DataFrame:
    """Add the feature vector, imputing ``base_rate`` as the closed rate of listings with no history."""
    centred = df.selectExpr("*", f"coalesce(habit - {base_rate}D, 0) AS habit_known")
    return with_features(centred, "array(room_type)", _NUMERIC_FEATURES, buckets=32)

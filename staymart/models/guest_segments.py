"""K-means segmentation of guests by the frequency, recency and diversity of their stays."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from staymart.functions.expressions import named_columns
from staymart.guests.activity import guest_histories
from staymart.operators.tallies import count_by
from staymart.sources import storage

BEHAVIOUR_COLUMNS = (
    "reviews",
    "listings",
    "cities",
    "months_active",
    "months_since_last",
)

# Features are scaled so that one unit represents twice the stays, twice the cities, always returning to
# the same listing, or about three years.
_FEATURE_ARRAY = """array(log2(reviews), log2(cities), 1 - listings / reviews, log2(1 + months_active / 36),
    months_since_last / 36)"""

_DESCRIPTION = """concat_ws(' ',
    CASE WHEN months_since_last < 18 THEN 'recent' WHEN months_since_last < 42 THEN 'fading' ELSE 'lapsed' END,
    CASE WHEN reviews < 1.5 THEN 'one-time' WHEN reviews < 4 THEN 'returning' ELSE 'frequent' END,
    if(cities < 1.5, 'guest', 'traveller'))"""


def guest_behaviour(reviews: DataFrame) -> DataFrame:
    """Return one row per guest with the ``BEHAVIOUR_COLUMNS``, as of the latest snapshot."""
    return (
        guest_histories(reviews)
        .withColumn("today", reviews.selectExpr("max(snapshot_date)").scalar())
        .selectExpr(
            "reviewer_id",
            "reviews",
            "listings",
            "cities",
            "int(months_between(last_review, first_review)) AS months_active",
            "greatest(int(months_between(today, last_review)), 0) AS months_since_last",
        )
    )


def segment_guests(
    guests: DataFrame, model_dir: str, *, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each guest from ``guest_behaviour`` to one of up to ``segments`` clusters, 1 being the most loyal.

    Many guests have identical features, so k-means is fitted on the distinct combinations, weighted by
    guest count. The model and a table of segment ``profiles`` are saved in ``model_dir``.
    """
    train_df = _with_feature_vector(
        storage.materialized(
            count_by(guests, *BEHAVIOUR_COLUMNS).sortWithinPartitions(
                *BEHAVIOUR_COLUMNS
            ),
            "distinct-habits",
        )
    )
    if train_df.isEmpty():
        return guests.selectExpr(
            "reviewer_id", "0 AS segment", "'' AS description", *BEHAVIOUR_COLUMNS
        )
    # The default solver fails when there are fewer distinct feature vectors than segments.
    estimator = KMeans(
        k=segments,
        seed=seed,
        weightCol="copies",
        predictionCol="cluster",
        tol=0.01,
        solver="row",
    )
    estimator.fit(train_df).write().overwrite().save(f"{model_dir}/centres")
    model = KMeansModel.load(f"{model_dir}/centres")
    profiles = storage.write_and_read(
        _profile_clusters(model.transform(train_df), segments), f"{model_dir}/profiles"
    )
    segment_lookup = broadcast(profiles.select("cluster", "segment", "description"))
    labelled = model.transform(_with_feature_vector(guests)).join(
        segment_lookup, "cluster"
    )
    return labelled.select("reviewer_id", "segment", "description", *BEHAVIOUR_COLUMNS)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(expr(_FEATURE_ARRAY)))


def _profile_clusters(clustered: DataFrame, segments: int) -> DataFrame:
    """Return each cluster's guest count, mean behaviour metrics, and derived segment number and description."""
    weighted_means = {
        name: f"sum({name} * copies) / sum(copies)" for name in BEHAVIOUR_COLUMNS
    }
    return (
        clustered.groupBy("cluster")
        .agg(*named_columns(guests="sum(copies)", **weighted_means))
        .orderBy(desc("reviews"), "months_since_last", "cluster")
        .limit(segments)
        .selectExpr(
            "*",
            "int(monotonically_increasing_id()) + 1 AS segment",
            f"{_DESCRIPTION} AS description",
        )
    )

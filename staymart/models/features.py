"""Feature engineering with the hashing trick, which needs no fitted vocabulary and handles unseen values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame


def with_features(
    df: DataFrame, tokens_expr: str, numeric_exprs: Sequence[str], *, buckets: int
) -> DataFrame:
    """Add an ``all_features`` vector of hashed token counts followed by numeric features.

    ``tokens_expr`` must evaluate to an array, and ``numeric_exprs`` to non-null values.
    """
    numeric_cols = [f"number_{index}" for index in range(len(numeric_exprs))]
    cast_exprs = (
        f"double({expr}) AS {name}" for name, expr in zip(numeric_cols, numeric_exprs)
    )
    df = df.selectExpr("*", f"array_compact({tokens_expr}) AS tokens", *cast_exprs)
    df = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=buckets
    ).transform(df)
    df = VectorAssembler(
        inputCols=["counts", *numeric_cols], outputCol="all_features"
    ).transform(df)
    return df.drop("tokens", "counts", *numeric_cols)


def build_variance_selector(df: DataFrame) -> VectorSlicer:
    """Build a stage that selects the non-constant ``features`` of ``df``, or the first if all are constant.

    MLlib does not penalise a zero-variance feature, such as an unused hash bucket, and then falls back from
    its exact solver to an iterative one whose result is non-deterministic.
    """
    (stats,) = df.select(
        Summarizer.metrics("min", "max").summary(df["all_features"])
    ).first()
    varying_indices = np.flatnonzero(
        stats["min"].toArray() < stats["max"].toArray()
    ).tolist()
    return VectorSlicer(
        inputCol="all_features", outputCol="features", indices=varying_indices or [0]
    )

"""Test the accuracy of the co-trained classifier on held-out labels."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from staymart.llm import inputs, quality_classifier
from staymart.llm.logistic import calibrated_fit
from staymart.llm.quality_classifier import CoTrainingConfig, with_quality_score
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df


def test_both_views_and_combined_score_generalize_to_held_out_labels(
    spark, sample_dir, monkeypatch
):
    training_sizes = []

    def spy_fit(features, labels, trusted, penalty):
        training_sizes.append((trusted, len(labels)))
        return calibrated_fit(features, labels, trusted, penalty)

    monkeypatch.setattr(quality_classifier, "calibrated_fit", spy_fit)
    docs = inputs.read_documents(spark, sample_dir, "source", "lang")
    labels = inputs.read_quality_labels(spark, sample_dir)
    scored_df = with_quality_score(
        docs, labels.filter("doc_id % 2 = 0"), CoTrainingConfig(max_labelled=160)
    )
    held_out = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()

    assert statistics.fmean(row.kept for row in held_out if row.label) >= 0.95
    assert statistics.fmean(row.kept for row in held_out if not row.label) <= 0.15
    base_rate = statistics.fmean(row.label for row in held_out)
    for score_column in ("content_score", "page_score", "score"):
        brier_score = statistics.fmean(
            (row[score_column] - row.label) ** 2 for row in held_out
        )
        assert brier_score <= 0.7 * base_rate * (1 - base_rate)
    assert {trusted for trusted, _ in training_sizes} == {160}
    assert (
        training_sizes[0][1]
        == 160
        < training_sizes[2][1]
        < training_sizes[-1][1]
        <= 160 * 1.75 + 2
    )


def test_single_class_labels_fall_back_to_base_rate(spark):
    labels = make_df(
        spark,
        "doc_id BIGINT, label INT",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0), (9, 0)],
    )
    actual_df = with_quality_score(
        make_documents_df(spark, {1: "a", 2: "b", 3: "c", 4: None, 5: " "}),
        labels,
        tags=(),
    )
    assert_same_rows(
        actual_df.select("doc_id", "score", "kept"),
        [
            (1, 2 / 3, True),
            (2, 2 / 3, True),
            (3, 2 / 3, True),
            (4, 0.0, False),
            (5, 0.0, False),
        ],
    )


def test_calibration_corrects_overconfidence_from_pseudo_labels():
    rng = np.random.default_rng(14)
    features = rng.normal(size=(8000, 1))
    labels = np.where(
        np.arange(8000) < 4000,
        rng.logistic(size=8000) < 2 * features[:, 0],
        features[:, 0] > 0,
    )
    model = calibrated_fit(features, labels.astype(float), trusted=4000, penalty=0.01)
    assert (model.weights[0], model.bias) == pytest.approx((2, 0), abs=0.2)

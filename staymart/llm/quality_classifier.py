"""Quality classifier trained on a small labelled set using co-training (Blum and Mitchell, COLT 1998).

One model uses a document's words and the other its page features: source, language, size and layout. In each round,
both score all unlabelled documents, and each model's confident predictions become pseudo-labels for the other. The
two calibrated views are then combined as independent evidence. Feature extraction, scoring and example selection run
on Spark over the whole corpus; only the bounded training sample is collected to the driver for fitting.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staymart.functions.expressions import literal, named_columns
from staymart.llm.frames import (
    pack_input_row,
    materialize_for_join,
    unpack_with_results,
)
from staymart.llm.logistic import LinearModel, calibrated_fit
from staymart.llm.tasks.features import views
from staymart.llm.text import TEXT
from staymart.operators.combine import stacked
from staymart.sources.storage import materialized

_TEACHERS = {"content": "page", "page": "content"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sample limits and hyperparameters for co-training.

    Training uses at most ``max_labelled`` labelled documents, sampled by hash. Each round raises each view's
    pseudo-label quota by ``growth`` times the labelled sample size, preserving its class balance. Pseudo-labels are
    sampled from the documents that the other view classifies with a probability of at least ``confidence``.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    growth: float = 0.25
    confidence: float = 0.9
    penalty: float = 0.03


def with_quality_score(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    *,
    tags: Sequence[str] = ("source", "lang"),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``content_score``, ``page_score``, the combined ``score``, and ``kept`` (whether it meets ``threshold``).

    ``labels`` assigns some ids a ``label`` of 1 (good) or 0 (bad). Null, invalid and conflicting labels are ignored.
    ``tags`` lists the categorical metadata columns, where null is its own category. Texts without words score 0.
    Training requires both classes; if either is missing, all other texts get the smoothed positive rate of the
    labels. Rows with null or duplicate ids are scored normally. Texts are never truncated, empty input gives empty
    output, and result columns overwrite same-named input columns.
    """
    hashed_tags = f"CAST(array({', '.join(f'xxhash64({literal(tag)}, `{tag}`)' for tag in tags)}) AS ARRAY<BIGINT>)"
    join_key = f"struct(doc_id, xxhash64(text, {hashed_tags}) AS content)"
    rows = docs.select(*named_columns(key=join_key, text=TEXT, tags=hashed_tags))
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_words BIGINT, content ARRAY<FLOAT>, page ARRAY<FLOAT>"
    features = materialized(
        _join_labels(rows.mapInArrow(views, schema).filter("n_words > 0"), labels),
        "views",
    )

    log_odds, prior = _co_train(features, config)
    score_exprs = {
        "content_score": _sigmoid(log_odds["content"]),
        "page_score": _sigmoid(log_odds["page"]),
        "score": _sigmoid(f"{log_odds['content']} + {log_odds['page']} - ({prior!r}D)"),
    }
    scores = features.groupBy("key").agg(
        *named_columns(**{name: f"max({expr})" for name, expr in score_exprs.items()})
    )
    scored = pack_input_row(docs, key=join_key).join(
        materialize_for_join(scores, "scores", 80), "key", "left"
    )
    results = {name: f"coalesce({name}, 0D)" for name in score_exprs}
    return unpack_with_results(
        scored, **results, kept=f"coalesce(score >= {threshold}, false)"
    )


def _join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    resolved_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(label="if(min(label) = max(label), INT(min(label)), NULL)"))
    )
    rows = features.selectExpr(
        "*", "key.doc_id", f"pmod(xxhash64(key), {1 << 52}) / {1 << 52} AS draw"
    )
    return rows.join(
        materialize_for_join(resolved_labels, "labels", 32), "doc_id", "left"
    ).drop("doc_id", "n_words")


def _co_train(
    features: DataFrame, config: CoTrainingConfig
) -> tuple[dict[str, str], float]:
    """Co-train both views and return their calibrated log-odds as SQL expressions, along with the prior log-odds."""
    labelled = features.filter("label IS NOT NULL")
    seed = (
        _sample_rows(labelled, config.max_labelled, labelled.count())
        .select("label", *_TEACHERS)
        .toArrow()
    )
    n_positive = pc.sum(seed["label"], min_count=0).as_py()
    class_counts = {1: n_positive, 0: len(seed) - n_positive}
    prior = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not all(class_counts.values()):
        return dict.fromkeys(_TEACHERS, f"{prior!r}D"), prior

    models = {view: _fit_view(seed, view, config) for view in _TEACHERS}
    for round_num in range(1, config.exchanges + 1):
        quotas = {
            label: math.ceil(round_num * config.growth * count)
            for label, count in class_counts.items()
        }
        pseudo_labels = _pseudo_labels(
            features.filter("label IS NULL"), models, quotas, config.confidence
        )
        models = {
            view: _fit_view(
                seed, view, config, pseudo_labels.filter(pc.field("view") == view)
            )
            for view in models
        }
    return {view: model.log_odds(view) for view, model in models.items()}, prior


def _pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, LinearModel],
    quotas: Mapping[int, int],
    confidence: float,
) -> pa.Table:
    """For each ``view``, collect the ``features`` of documents whose ``label`` the other view predicts confidently.

    Examples are resampled every round so that errors from an early model do not persist in the training set.
    """
    margin = math.log(confidence / (1 - confidence))
    confidence_filters = {
        (
            view,
            label,
        ): f"{'' if label else '-'}{models[teacher].log_odds(teacher)} >= {margin}"
        for view, teacher in _TEACHERS.items()
        for label in quotas
    }
    counts = unlabelled.selectExpr(
        *(f"count_if({condition}) AS sure" for condition in confidence_filters.values())
    ).first()
    samples = []
    for (view, label), count in zip(confidence_filters, counts):
        sampled = _sample_rows(
            unlabelled, quotas[label], count, confidence_filters[view, label]
        )
        samples.append(
            sampled.selectExpr(
                f"'{view}' AS view", f"{label} AS label", f"{view} AS features", "draw"
            )
        )
    return stacked(samples).toArrow().sort_by("draw")


def _sample_rows(
    rows: DataFrame, wanted: int, available: int, condition: str = "true"
) -> DataFrame:
    """Sample the ``wanted`` rows with the lowest ``draw`` hash from the ``available`` rows matching the condition.

    Rows well above the expected cutoff are filtered out first; otherwise every task would send its own full top-k.
    """
    prefiltered = rows.filter(
        f"draw <= {(1.25 * wanted + 50) / max(available, 1)}D AND {condition}"
    )
    return prefiltered.orderBy("draw").limit(wanted)


def _fit_view(
    seed: pa.Table,
    view: str,
    config: CoTrainingConfig,
    pseudo_labels: pa.Table | None = None,
) -> LinearModel:
    parts = [(seed[view], seed["label"])] + (
        []
        if pseudo_labels is None
        else [(pseudo_labels["features"], pseudo_labels["label"])]
    )
    labels = np.concatenate([labels.to_numpy() for _, labels in parts]).astype(float)
    features = np.concatenate(
        [pc.list_flatten(features).to_numpy() for features, _ in parts]
    ).astype(float)
    return calibrated_fit(
        features.reshape(len(labels), -1), labels, len(seed), config.penalty
    )


def _sigmoid(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"

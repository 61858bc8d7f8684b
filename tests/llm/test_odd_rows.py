"""Test every operator and stage on nulls, huge texts, duplicate rows, column name collisions and empty input."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from staymart.llm import (
    exact_dedup,
    frames,
    jaccard_join,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
)
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


def as_operator(stage, docs):
    return stage(docs.sparkSession, docs, "")


ANNOTATORS = {
    "mixing": mixing.with_mix_copies,
    "personal_data": personal_data.with_personal_data,
    "sharding": lambda docs: sharding.with_shards(docs, 3),
    "classifier": lambda docs: quality_classifier.with_quality_score(
        docs, docs.withColumn("label", docs.doc_id % 2)
    ),
    "substring_dedup": substring_dedup.without_repeated_passages,
    "byte_bpe": partial(as_operator, corpus_pipeline.tokenize),
    "exact_dedup": exact_dedup.copy_groups,
    "jaccard_join": jaccard_join.with_components,
    "quality_rules": quality_rules.with_quality_verdict,
}
SELECTORS = {
    f"{name}_stage": partial(as_operator, stage)
    for name, stage in corpus_pipeline.STAGES[:-1]
}
OPERATORS = ANNOTATORS | SELECTORS

INTERNAL_COLUMN_NAMES = (
    "carried",
    "key",
    "digest",
    "words",
    "place",
    "index",
    "id",
    "marks",
    "count",
    "salt",
    "a.b c",
)
OUTPUT_COLUMN_NAMES = (
    "kept",
    "size",
    "copies",
    "n_words",
    "spans",
    "ids",
    "Shard",
    "score",
    "component_id",
)


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(15), 200_000, vocabulary=2000),
        "x" * 200_000,
    ]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    rows += [
        rows[3],
        rows[-2],
        (None, None, None, None),
        (None, "no id", None, None),
        (3, "same id", "xx", ""),
    ]
    docs = make_df(
        spark, "doc_id BIGINT, text STRING, lang STRING, source STRING", rows
    ).repartition(2)
    return docs.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        ),
    )


@pytest.fixture(scope="module")
def results(odd_docs, sweep):
    """Run each operator with broadcasting disabled, recording its output and its row count on empty input."""

    def run_operator(name: str):
        return OPERATORS[name](odd_docs).toArrow(), len(
            OPERATORS[name](odd_docs.limit(0)).collect()
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
        yield sweep(run_operator)


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotators_preserve_rows_and_passthrough_columns(results, odd_docs, name):
    actual, empty_input_row_count = results[name].result()
    assert empty_input_row_count == 0
    assert Counter(actual["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, *_ in collect_rows(odd_docs)
    )
    assert len({column.lower() for column in actual.column_names}) == actual.num_columns
    assert all(
        set(actual[column].to_pylist()) == {"mine"} for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", SELECTORS)
def test_selectors_return_selected_rows_unchanged(results, odd_docs, name):
    actual, empty_input_row_count = results[name].result()
    assert empty_input_row_count == 0
    assert actual.column_names == odd_docs.columns
    assert (
        set()
        < {tuple(row.values()) for row in actual.to_pylist()}
        <= set(collect_rows(odd_docs))
    )

"""Test source targets against a plain Python reference, and the guarantees of systematic sampling."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from staymart.llm.mixing import MixConfig, mix, with_mix_copies
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = (
        ["hot"] * 600
        + ["Z"] * 300
        + ["é"] * 20
        + ["😀"] * 400
        + ["￮"] * 100
        + [""] * 50
        + [None] * 300
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (-1, None, "silent"), (-2, " ", "silent")]


def test_sampled_source_size_is_within_one_document_of_target(spark, rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_mix_targets(source_sizes, (3, 1, 2), 1.5, 2)
    assert (
        0
        < sum(
            targets[source] == 2 * size for source, size in source_sizes.items() if size
        )
        < len(source_sizes) - 1
    )

    actual = with_mix_copies(make_df(spark, DOCUMENT_SCHEMA, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        expected_copies = row.target / max(row.source_size, 1)
        assert math.floor(expected_copies) <= row.copies <= math.ceil(expected_copies)
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(
    spark, rows, many_small_tasks
):
    planned_copies = collect_rows(
        with_mix_copies(make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(1)).select(
            "doc_id", "copies"
        )
    )
    mixed_counts = Counter(
        collect_rows(mix(make_df(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(7)))
    )
    assert {row[0]: copies for row, copies in mixed_counts.items()} == {
        doc_id: n for doc_id, n in planned_copies if n
    }
    assert set(mixed_counts) <= set(rows)
    assert (
        Counter(
            collect_rows(mix(make_df(spark, DOCUMENT_SCHEMA, rows), MixConfig(seed=1)))
        )
        != mixed_counts
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "a b", "x"), (2, "c d", None), (3, "e f g h", "unnamed")],
    )
    actual_df = with_mix_copies(
        docs, MixConfig({"x": 3, None: 1}, budget=1, max_copies=5)
    )
    assert_same_rows(
        actual_df.select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 2.0, 1), (3, 0.0, 0)],
    )


def test_duplicate_rows_are_counted_and_budget_is_capped_by_max_copies(spark):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(None, "a b", "x")] * 3)
    actual_df = with_mix_copies(docs, MixConfig(budget=9))
    assert (
        collect_rows(actual_df.select("source_size", "target", "copies"))
        == [(6, 12.0, 2)] * 3
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(weights=(1, -1))

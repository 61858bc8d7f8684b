"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from staymart.llm.substring_dedup import difference_cover, without_repeated_passages
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_random_ids,
    generate_text,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    passages = [
        generate_text(rng, word_count) for word_count in (19, 20, 20, 21, 33, 70, 200)
    ]
    fragment_factories = [
        lambda: rng.choice(passages),
        lambda: generate_text(rng, rng.randrange(40)),
    ]
    texts = [
        rng.choice(" \n\t").join(rng.choice(fragment_factories)() for _ in range(i % 5))
        for i in range(150)
    ]
    for offset_a in range(13):
        for offset_b in range(13):
            passage = generate_text(rng, 20)
            texts += [
                f"{generate_text(rng, offset)} {passage} {generate_text(rng, 2)}"
                for offset in (offset_a, offset_b)
            ]
    repetitive_texts = [
        "a " * 20,
        "b " * 21,
        "c d e " * 50,
        generate_text(rng, 3000, vocabulary=2),
    ]
    return assign_random_ids(rng, [*EDGE_CASE_TEXTS, *texts, *repetitive_texts])


@pytest.mark.parametrize(
    "window, period, partitions",
    [(20, 13, 1), (20, 13, 7), (20, 7, 3), (5, 5, 3), (1, 1, 3)],
)
def test_deduplicated_text_matches_brute_force(
    spark, texts, window, period, partitions
):
    expected = brute_force.deduplicate_passages(texts, window)
    actual = without_repeated_passages(
        make_documents_df(spark, texts, partitions), window=window, period=period
    ).collect()
    assert {row.doc_id: brute_force.words(row.text) for row in actual} == expected
    for row in actual:
        words = brute_force.words(texts[row.doc_id])
        removed_indices = {
            i for span in row.removed_spans for i in range(span.start, span.end)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert [
            word for i, word in enumerate(words) if i not in removed_indices
        ] == expected[row.doc_id]
        assert removed_indices or row.text == (texts[row.doc_id] or "")


@pytest.mark.parametrize("partitions", [1, 4])
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark, partitions):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (None, "x\na b c\ny"),
        (9, "a b c z"),
        (9, "p q r"),
    ]
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows).repartition(partitions)
    actual_df = without_repeated_passages(docs, window=3, period=2).select(
        "doc_id", "text"
    )
    assert_same_rows(
        actual_df, [(7, "a b c"), (7, "a b c"), (None, "x\ny"), (9, "z"), (9, "p q r")]
    )


def test_difference_cover_generates_every_residue():
    assert len(difference_cover(13)) == 4
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))

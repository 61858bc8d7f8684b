"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from staymart.llm import jaccard_join
from staymart.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_similar_pairs,
    with_components,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    generate_text,
)


@pytest.fixture(scope="module")
def texts():
    """Generate edited copies above and below the threshold, an edit chain, growing prefixes and a shared passage."""
    rng = random.Random(10)
    originals = [
        generate_text(rng, num_words) for num_words in (12, 40, 75, 140, 140, 300, 900)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randrange(len(text) // 150 + 2))
        for text in originals
        for _ in range(30)
    ]
    edit_chain = [generate_text(rng, 200)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    prefix_words = generate_text(rng, 130).split()
    shared_passage = generate_text(rng, 100)
    texts += [" ".join(prefix_words[:num_words]) for num_words in range(1, 130, 2)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randrange(40))}" for _ in range(60)
    ]
    return assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *texts,
            *edit_chain,
            originals[3].upper(),
            "É é İ ß 😀 𝒜 日本語 TEXT",
            "",
            None,
        ],
    )


@pytest.mark.parametrize(
    "similarity, tile_sets", [(Similarity(3, 90), 512), (Similarity(5, 80), 6)]
)
def test_connected_components_match_brute_force(spark, texts, similarity, tile_sets):
    labels = brute_force.find_connected_components(texts, *similarity)
    shingle_counts = {
        doc_id: len(brute_force.shingles(text, similarity.words))
        for doc_id, text in texts.items()
    }
    actual_df = with_components(
        make_documents_df(spark, texts), similarity, tile_sets=tile_sets
    ).drop("text")
    assert_same_rows(
        actual_df,
        [
            (doc_id, shingle_counts[doc_id], label, label == doc_id)
            for doc_id, label in labels.items()
        ],
    )


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(1, 50)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, texts, similarity):
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    expected = brute_force.links(
        {doc_id: text for text, doc_id in min_id_by_text.items()}, *similarity
    )
    assert_same_rows(
        find_similar_pairs(make_documents_df(spark, texts), similarity, tile_sets=20),
        expected,
    )


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    original = generate_text(random.Random(11), 150)
    texts = {doc_id: f"{original} stamp{doc_id}" for doc_id in range(1500)}
    probe_counts = []
    original_verify = jaccard_join._SimilarityIndex._verified

    def verify_spy(index, indexed_df, probe_df, **kwargs):
        probe_counts.append(probe_df.count())
        return original_verify(index, indexed_df, probe_df, **kwargs)

    monkeypatch.setattr(jaccard_join._SimilarityIndex, "_verified", verify_spy)
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, texts)), [(0, texts[0])]
    )
    assert probe_counts == [1499, 0]


def test_empty_segments_do_not_cause_unrelated_texts_to_be_indexed(spark):
    rng = random.Random(12)
    texts = {doc_id: generate_text(rng, 30 + doc_id) for doc_id in range(400)}
    texts[400] = f"{texts[200]} stamp"
    index = jaccard_join._SimilarityIndex(
        make_documents_df(spark, texts), Similarity(5, 80), jaccard_join.TILE_SETS
    )
    assert_same_rows(index._texts.select("text"), [(texts[200],), (texts[400],)])


def test_large_cluster_is_not_compared_with_unrelated_pairs(spark, monkeypatch):
    rng = random.Random(13)
    original = generate_text(rng, 150)
    unrelated_texts = [generate_text(rng, 150) for _ in range(100)]
    texts = (
        [f"{original} stamp{i}" for i in range(400)]
        + unrelated_texts
        + [f"{text} stamp" for text in unrelated_texts]
    )
    probe_counts = []
    original_verify = jaccard_join._SimilarityIndex._verified

    def verify_spy(index, indexed_df, probe_df, **kwargs):
        probe_counts.append(probe_df.count())
        return original_verify(index, indexed_df, probe_df, **kwargs)

    monkeypatch.setattr(jaccard_join._SimilarityIndex, "_verified", verify_spy)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, dict(enumerate(texts)))
    ).select("doc_id")
    assert_same_rows(deduplicated_df, [(doc_id,) for doc_id in (0, *range(400, 500))])
    assert probe_counts == [499, 0]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (4, "A b"),
        (4, "A b"),
        (4, "other"),
        (9, "a  B"),
        (None, "alone"),
        (5, None),
        (6, None),
    ]
    actual_df = with_components(
        make_df(spark, "doc_id BIGINT, text STRING", rows)
    ).drop("n_shingles")
    expected_results = [
        (4, False),
        (4, True),
        (4, True),
        (4, True),
        (4, False),
        (None, True),
        (5, True),
        (6, True),
    ]
    assert_same_rows(
        actual_df, [row + result for row, result in zip(rows, expected_results)]
    )

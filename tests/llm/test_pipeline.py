"""Run the pipeline end to end on the sample corpus and check each stage against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from staymart.llm import byte_bpe, jobs
from tests.builders import read_rows
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Run the pipeline once and return the input of each stage, followed by the final output."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, data_dir):
            stage_inputs.append(docs)
            return stage(session, docs, data_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result_df = corpus_pipeline.run(spark, sample_dir)
    return [*stage_inputs, result_df]


def texts_of(docs) -> dict[int, str]:
    return dict(collect_rows(docs.select("doc_id", "text")))


def test_all_stages_but_the_last_return_documents_unchanged(stages):
    input_rows = set(collect_rows(stages[0]))
    assert all(
        docs.dtypes == stages[0].dtypes and set(collect_rows(docs)) < input_rows
        for docs in stages[1:-1]
    )


def test_quality_filter_matches_labels_for_documents_meeting_min_length(
    stages, sample_dir
):
    before, after = map(texts_of, stages[:2])
    labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if len(brute_force.words(before[row["doc_id"]])) >= 20
    ]
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in after) for row in labels
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_dedup_keeps_one_document_per_duplicate_group(stages):
    filtered, exact_deduped, near_deduped = map(texts_of, stages[1:4])
    assert (
        set(exact_deduped)
        == {group[0] for group in brute_force.group_exact_duplicates(filtered).values()}
        < set(filtered)
    )
    assert (
        set(near_deduped)
        == set(brute_force.find_connected_components(exact_deduped, 5, 80).values())
        < set(exact_deduped)
    )


def test_near_dedup_threshold_is_80_percent_jaccard_on_five_word_shingles(spark):
    # The texts are synthetic. Each comment gives the Jaccard similarity to the original.
    edits = [
        lambda words: words[:230],  # 196 / 226
        lambda words: [
            "other" if i in (30, 70, 110, 150) else words[i] for i in range(200)
        ],  # 176 / 216
        lambda words: words[:249],  # 196 / 245, exactly 0.8
        lambda words: words[:250],  # 196 / 246
        lambda words: [
            "other" if i % 40 == 30 else words[i] for i in range(200)
        ],  # 171 / 221; 0.86 with 3-word shingles
    ]
    texts = {}
    for pair_id, edit in enumerate(edits):
        words = [f"w{pair_id}x{i}" for i in range(250)]
        texts |= {pair_id: " ".join(words[:200]), 10 + pair_id: " ".join(edit(words))}
    deduped_df = corpus_pipeline.near_dedup(spark, make_documents_df(spark, texts), "")
    assert sorted(texts_of(deduped_df)) == [0, 1, 2, 3, 4, 13, 14]


def test_mix_upsamples_words_by_50_percent_and_is_tokenized_losslessly(spark, stages):
    before, after = (
        collect_rows(docs.select("doc_id", "text")) for docs in stages[3:5]
    )
    words_before, words_after = (
        sum(len(brute_force.words(text)) for _, text in rows)
        for rows in (before, after)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    decoded_df = stages[5].select(
        "doc_id",
        byte_bpe.decode_ids(spark, col("ids"), jobs.load_vocabulary()).cast("string"),
    )
    assert_same_rows(decoded_df, after)
    assert stages[5].filter("NOT lossless OR n_tokens != size(ids)").isEmpty()

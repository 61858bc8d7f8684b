"""Tests that exact deduplication matches the Python reference regardless of which groups are heavy hitters."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from staymart.functions.expressions import named_columns
from staymart.llm.exact_dedup import (
    DEDUP_COLUMNS,
    copy_groups,
    drop_exact_duplicates,
    find_heavy_hitters,
)
from staymart.llm.tasks.frequent import summarise
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, assign_random_ids


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    hot_key_texts = [
        f"hot{rng.choice(['', ' ', ' \n', '\t\t'])}text" for _ in range(400)
    ]
    return assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *hot_key_texts,
            *(f"text {rng.randrange(400)}" for _ in range(600)),
        ],
    )


@pytest.mark.parametrize("max_heavy", [1, 3, 4096])
def test_duplicate_groups_match_brute_force(spark, texts, max_heavy):
    expected_groups = brute_force.group_exact_duplicates(texts)
    groups_df = copy_groups(make_documents_df(spark, texts), max_heavy=max_heavy)
    assert_same_rows(
        groups_df, [(doc_id, *group) for doc_id, group in expected_groups.items()]
    )
    expected_docs = [
        (doc_id, texts[doc_id]) for doc_id, group in expected_groups.items() if group[2]
    ]
    assert_same_rows(
        drop_exact_duplicates(make_documents_df(spark, texts), max_heavy=max_heavy),
        expected_docs,
    )


def test_group_with_a_third_of_rows_is_a_heavy_hitter(spark, texts):
    dedup_keys_df = make_documents_df(spark, texts, 5).select(
        *named_columns(**DEDUP_COLUMNS)
    )
    assert collect_rows(
        find_heavy_hitters(dedup_keys_df, max_heavy=2).select("copies")
    ) == [(400,)]


def test_frequency_sketch_error_bound_holds_across_batches():
    rng = random.Random(4)
    digests = [str(int(rng.paretovariate(0.5))).encode() for _ in range(5000)]
    batches = pa.table({"digest": digests}).to_batches(max_chunksize=70)
    estimated_counts = {
        row["digest"]: row["votes"]
        for batch in summarise(batches, 9)
        for row in batch.to_pylist()
    }
    assert len(estimated_counts) <= 9
    assert all(
        count - 500 <= estimated_counts.get(digest, 0) <= count
        for digest, count in Counter(digests).items()
    )


def test_keeps_one_of_identical_rows_and_ranks_null_ids_last(spark):
    docs_df = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(5, "a b"), (5, "a b"), (None, "a b"), (1, "ab"), (None, "c")],
    )
    assert_same_rows(
        copy_groups(docs_df).select("doc_id", "keep_id", "group_size", "kept"),
        [
            (5, 5, 4, True),
            (5, 5, 4, False),
            (None, 5, 4, False),
            (1, 5, 4, False),
            (None, None, 1, True),
        ],
    )

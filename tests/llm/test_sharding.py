"""Test that shards are balanced key ranges, even when one skewed key holds a third of the bytes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from staymart.llm import sharding
from staymart.llm.sharding import with_shards, write_shards
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, assign_random_ids


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    varied_texts = [f"{i % 5000} " * (1 + i % 5000 % 30) for i in range(8000)]
    return assign_random_ids(
        rng, [*EDGE_CASE_TEXTS, *varied_texts, *["hot " * 20] * 4000]
    )


def test_shards_are_balanced_and_slots_are_contiguous(spark, texts):
    actual = with_shards(
        make_documents_df(spark, texts), 6, ranges_per_shard=32
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in actual:
        assert row.size == len((row.text or "").encode()) + 8
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(6))
    assert all(
        size == pytest.approx(shard_sizes.total() / 6, rel=1 / 32)
        for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 20
    ]
    assert_same_rows(
        with_shards(make_documents_df(spark, texts, 7), 6, ranges_per_shard=32),
        map(tuple, actual),
    )


def test_skewed_keys_are_isolated_within_five_passes(spark, monkeypatch):
    passes, original_measure = [], sharding._measured
    monkeypatch.setattr(
        sharding, "_measured", lambda df: passes.append(1) or original_measure(df)
    )
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, id % 2, id)) AS text"
    )
    assert with_shards(docs, 4, ranges_per_shard=4).count() == 60_000
    assert len(passes) <= 5


def test_written_shards_are_sorted_by_string_key(spark, texts, tmp_path):
    write_shards(
        with_shards(make_documents_df(spark, texts), 4, key="text"),
        f"{tmp_path}/shards",
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert written_texts == sorted(
        texts.values(), key=lambda text: (text is not None, text or "")
    )


def test_oversized_record_leaves_no_shard_empty(spark):
    texts = {0: "x" * 10_000} | {doc_id: f"{doc_id:03}" for doc_id in range(1, 91)}
    actual_df = (
        with_shards(make_documents_df(spark, texts), 4, key="doc_id")
        .groupBy("shard")
        .count()
    )
    assert_same_rows(actual_df, [(0, 1), (1, 30), (2, 30), (3, 30)])


def test_duplicate_rows_get_consecutive_slots(spark):
    docs = make_df(spark, "doc_id BIGINT, text STRING", [(None, None)] * 3)
    assert_same_rows(
        with_shards(docs, 2).select("shard", "slot"), [(0, 0), (0, 1), (0, 2)]
    )

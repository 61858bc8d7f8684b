"""Tests for the corpus reports on the sample tables, checked against SQL or brute-force references."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
import tiktoken

from staymart.llm import jobs
from staymart.plain_sql import build_job_sql
from tests.builders import read_rows
from tests.comparing import assert_same_rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(sample_dir, "documents")
    }


def test_exact_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.execute(build_job_sql(jobs.exact_copy_groups)).fetchall()
    assert_same_rows(jobs.exact_copy_groups(spark, sample_dir), expected)


def test_source_mix_approximates_target_sizes(spark, sample_dir, texts):
    rows = jobs.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    for source, target in brute_force.compute_mix_targets(
        {row.source: row.source_size for row in rows}, (3, 1, 2), 1.5, 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=max(row.size for row in source_rows)
        )


def test_pii_report_includes_seed_spans(spark, sample_dir, texts):
    rows = jobs.personal_data_report(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.find_seed_spans(texts[row.doc_id])
        formatted_spans, counts = [":".join(map(str, span)) for span in spans], Counter(
            pii_type for pii_type, _, _ in spans
        )
        assert row[1:6] == (
            *(counts[pii_type] for pii_type in brute_force.PII_PATTERNS),
            brute_force.checksum(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_shard_report_balances_shard_sizes(spark, sample_dir, texts):
    rows = jobs.shard_assignment(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(jobs.SHARDS)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= max(row.size for row in rows)


def test_shard_report_computes_checksums_after_sharding(
    spark, sample_dir, texts, monkeypatch
):
    original_with_shards = jobs.with_shards

    def shard_and_corrupt_text(*args, **kwargs):
        return original_with_shards(*args, **kwargs).selectExpr(
            "* EXCEPT (text)", "concat(text, '!') AS text"
        )

    monkeypatch.setattr(jobs, "with_shards", shard_and_corrupt_text)
    actual_df = jobs.shard_assignment(spark, sample_dir).select("doc_id", "text_crc32")
    assert_same_rows(
        actual_df,
        [(doc_id, zlib.crc32(f"{text}!".encode())) for doc_id, text in texts.items()],
    )


def test_passage_report_hashes_deduplicated_text(spark, sample_dir, texts):
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            brute_force.checksum(" ".join(retained_words)),
        )
        for doc_id, retained_words in brute_force.deduplicate_passages(
            texts, 20
        ).items()
    ]
    assert_same_rows(jobs.repeated_passage_report(spark, sample_dir), expected)


def test_token_report_hashes_match_tiktoken(spark, sample_dir, texts):
    vocabulary = jobs.load_vocabulary()
    reference_tokenizer = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            brute_force.checksum(text),
        )
        for (doc_id, text), ids in zip(
            texts.items(), map(reference_tokenizer.encode_ordinary, texts.values())
        )
    ]
    assert_same_rows(jobs.token_round_trip(spark, sample_dir), expected)


def test_quality_report_rejects_short_or_repetitive_documents(spark, sample_dir, texts):
    rows = jobs.quality_rule_report(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: brute_force.compute_quality_metrics(texts[doc_id]) for doc_id in texts
    }
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.base_failed and row.kept for row in rows)

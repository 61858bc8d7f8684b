"""Test the quality rules against a plain Python reference and at their thresholds."""

from __future__ import annotations

import random
import re

from staymart.llm.quality_rules import Rule, drop_low_quality, with_quality_verdict
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ("a", "b", "é#", " ", " ", " ", "\n", "\r\n", "\t")
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *texts, *("x " * count for count in range(6, 11))])
    )
    actual_df = with_quality_verdict(make_documents_df(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, *brute_force.compute_quality_metrics(text))
            for doc_id, text in texts.items()
        ],
    )


def test_each_low_quality_text_fails_expected_rule(spark):
    # The low-quality texts are synthetic.
    clean_text = generate_text(random.Random(2), 100)
    lines = [
        " ".join(clean_text.split()[start : start + 10]) for start in range(0, 100, 10)
    ]
    expected = {
        clean_text: [],
        " ".join(clean_text.split()[:20]): [],
        " ".join(clean_text.split()[:19]): ["length"],
        f"{clean_text} {'y' * 5000}": ["word_length"],
        clean_text.replace(" ", " | "): ["symbols"],
        re.sub(r"\b(the|of|and)\b", "zzz", clean_text): ["stop_words"],
        f"{clean_text} {clean_text}": ["repeated_words"],
        " ".join(f"{word} {word}" for word in clean_text.split()): ["stutter"],
        "\nmenu\nmenu\n".join(lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["cut_off_lines"],
        "\n".join(lines[:3] + [line.upper() for line in lines[3:]]): ["shouted_lines"],
    }
    docs = make_df(
        spark, "text STRING, lang STRING", [(text, "en") for text in expected]
    )
    assert (
        dict(collect_rows(with_quality_verdict(docs).select("text", "failed_rules")))
        == expected
    )
    assert_same_rows(
        drop_low_quality(docs),
        [(text, "en") for text, failed_rules in expected.items() if not failed_rules],
    )


def test_stop_word_rule_is_skipped_for_other_languages(spark):
    text = " ".join(f"sana{i}" for i in range(30))
    docs = make_df(
        spark, "text STRING, lang STRING", [(text, "en"), (text, "fi"), (text, None)]
    )
    assert_same_rows(drop_low_quality(docs).select("lang"), [("fi",), (None,)])


def test_ratio_threshold_is_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", at_most=0.29)]
    docs = make_documents_df(
        spark, {count: "# " * count + "w " * (100 - count) for count in (28, 29, 30)}
    )
    assert_same_rows(drop_low_quality(docs, rules).select("doc_id"), [(28,), (29,)])
    assert drop_low_quality(docs, [], {}).count() == 3


def test_query_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    verdict_df = with_quality_verdict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not re.search(
        "Exchange|Python|Arrow|Generate",
        verdict_df._jdf.queryExecution().executedPlan().toString(),
    )

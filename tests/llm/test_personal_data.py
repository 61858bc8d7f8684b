"""Test PII detection and redaction. All addresses and numbers here are synthetic."""

from __future__ import annotations

import random

from staymart.llm.personal_data import (
    LEARNED_KIND,
    BootstrapConfig,
    redact,
    with_personal_data,
)
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

TEXT_FRAGMENTS = (
    *(
        "ann@mail.example",
        "a@b.c_d@e.f",
        "x@y",
        "10.0.0.255",
        "1.2.3.256",
        "0000000000001.2.3.4",
        "1.2.3.4.5.6.7.8",
    ),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+4111111111111111",
        "+12 34",
        "😀",
        "é",
    ),
    *"0 9 . - + @ ( a".split(),
    *(" ", " ", "\n"),
)


def find_learned_spans(
    spark, texts: list[str], **config_kwargs
) -> set[tuple[str, str]]:
    rows = with_personal_data(
        make_documents_df(spark, dict(enumerate(texts))),
        BootstrapConfig(**config_kwargs),
    ).collect()
    spans = (
        (row.text, span)
        for row in rows
        for span in row.spans
        if span.kind == LEARNED_KIND
    )
    return {(text[span.start : span.end], span.resembles) for text, span in spans}


def test_seed_spans_match_brute_force(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *texts]))
    for row in with_personal_data(make_documents_df(spark, texts)).collect():
        seed_spans = [span[:3] for span in row.spans if span.kind != LEARNED_KIND]
        assert seed_spans == brute_force.find_seed_spans(row.text)
        learned_spans = [span for span in row.spans if span.kind == LEARNED_KIND]
        assert not any(
            start < span.end and span.start < end
            for span in learned_spans
            for _, start, end in seed_spans
        )


def test_long_repetitive_text_does_not_hang_or_overflow_matcher(spark):
    long_texts = (
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 150_000,
        "ab12cd " * 20_000,
    )
    docs = make_documents_df(
        spark, {doc_id: f"{text}, 1.2.3.4" for doc_id, text in enumerate(long_texts)}
    )
    actual = collect_rows(
        with_personal_data(docs).selectExpr(
            "element_at(spans, -1).end = length(text)", "size(spans)"
        )
    )
    assert sorted(actual) == [(True, 1)] * 4 + [(True, 2)]


def test_bootstrapping_learns_new_formats_on_each_pass(spark):
    local_numbers = [f"555-01-{number}" for number in range(10, 18)]
    texts = [f"please ring +1 555 010 {number}" for number in range(1000, 1030)]
    texts += [f"please ring {number}" for number in local_numbers]
    texts += [f"pager {number}" for number in [*local_numbers, "PG77-1234"]]
    texts += [f"released 2024-01-{day}" for day in range(10, 30)] + [
        "released 1.2.3.4",
        "please ring tomorrow",
    ]
    first_pass_spans = {(number, "phone") for number in local_numbers}
    assert find_learned_spans(spark, texts, passes=1) == first_pass_spans
    assert find_learned_spans(spark, texts) == first_pass_spans | {
        ("PG77-1234", "phone")
    }


def test_no_pattern_is_learned_from_duplicates_of_one_seed(spark):
    assert not find_learned_spans(
        spark, ["write to ann@mail.example"] * 50 + ["write to room-101"]
    )


def test_redaction_merges_overlapping_spans(spark):
    docs = make_documents_df(
        spark, {1: "é ann@mail.example or root@10.0.0.1!", 2: None, 3: "nothing"}
    )
    actual = dict(
        collect_rows(redact(with_personal_data(docs)).select("doc_id", "text"))
    )
    assert actual == {1: "é [email] or [email]!", 2: None, 3: "nothing"}

"""Test the cell-level cleaning rules and table cleaning. The malformed values here are synthetic."""

from __future__ import annotations

import datetime
import random
import sys

import pytest

from staymart.cleaning.tables import clean, clean_value_counts
from staymart.functions import cells
from staymart.functions.expressions import literal
from staymart.operators.tallies import count_by
from staymart.schemas import CALENDAR, DATASETS, LISTINGS, REVIEWS, Kind
from tests import awkward, brute_force
from tests.builders import JANUARY, make_df
from tests.comparing import assert_same_rows, collect_rows

EXAMPLES = {
    cells.without_tokens: {"N/A": None, "": None, " N/A ": " N/A ", "Null": "Null"},
    cells.without_urls: {
        "see https://a.example/x, ok": "see  ok",
        "awww.nice place": "a place",
        "HTTP://A.EXAMPLE": "HTTP://A.EXAMPLE",
        "http:// x": "http:// x",
    },
    cells.text: {
        "a\r\n\tb  c ": "a b c",
        "https://a.example next": "next",
        "www.a.example": None,
        'say "hi"': 'say "hi"',
        "9223372036854775809": "9223372036854775809",
    },
    cells.quotes_doubled: {'say "hi"': 'say ""hi""'},
    cells.price: {
        " $1,250.50 ": 1250.5,
        "-$5": -5.0,
        "$": None,
        "R$50": None,
        "1.234,56": 1.23456,
        "inf": None,
    },
    cells.number: {
        "1e3": 1000.0,
        ".5": 0.5,
        "2.": 2.0,
        "1,000": None,
        "12d": None,
        "1e999": None,
        "9" * 400: None,
    },
    cells.integer: {
        "4.0": 4,
        "-2.9": -2,
        "2147483647.9": 2147483647,
        "2147483648": None,
    },
    cells.flag: {"T": "true", "f": "false", " t ": "true", "Yes": "yes"},
    cells.date: {
        "2024-02-29": datetime.date(2024, 2, 29),
        "2025-02-30": None,
        "19/03/2025": None,
        "2025": None,
    },
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_rule_on_examples(spark, any_mode, rule):
    expected = {**EXAMPLES[rule], None: None}
    actual_df = make_df(
        spark, "cell STRING", [(cell,) for cell in expected]
    ).selectExpr("cell", rule("cell"))
    assert dict(collect_rows(actual_df)) == expected


def test_rules_match_brute_force_on_random_values(spark, any_mode):
    rng = random.Random(1)
    fragments = [
        *"0123456789.,$+-eE tf\n  \u200b/",
        "www.",
        "http://",
        "2025-",
        "01-",
        "31",
    ]
    samples = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(3000)]
    samples += [
        cell
        for dirty_values in awkward.DIRTY_VALUES_BY_KIND.values()
        for cell in dirty_values
    ]
    raw_df = make_df(spark, "cell STRING", [(cell,) for cell in samples]).repartition(2)
    actual_df = raw_df.selectExpr(
        "cell",
        *(f"{cells.clean_cell('cell', kind)} AS as_{kind.value}" for kind in Kind),
    )
    assert_same_rows(
        actual_df,
        [
            (cell, *(brute_force.clean_cell(cell, kind) for kind in Kind))
            for cell in samples
        ],
    )


def test_all_unicode_whitespace_is_normalized(spark):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    ]
    actual_df = make_df(
        spark, "cell STRING", [(f"{space}a{space}b",) for space in spaces]
    ).selectExpr(cells.text("cell"))
    assert collect_rows(actual_df) == [("a b",)] * 29


def test_long_text_is_cleaned_without_truncation(spark):
    long_text_df = make_df(
        spark, "cell STRING", [("word \t" * 300_000 + "www.a.example end",)]
    )
    assert collect_rows(long_text_df.selectExpr(cells.text("cell"))) == [
        ("word " * 300_000 + "end",)
    ]


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_missing_columns_are_null_and_unknown_columns_are_dropped(spark, dataset):
    raw_df = make_df(
        spark, f"surprise STRING, {dataset.listing_column} STRING", [("x", " 7 ")]
    )
    cleaned_df = clean(raw_df, dataset)
    assert cleaned_df.schema.toNullable() == dataset.schema
    assert {value for value in cleaned_df.drop("processed_date").first()} == {"7", None}


def test_processed_date_and_null_tokens_are_configurable(spark):
    raw_df = make_df(spark, "name STRING, license STRING", [("None", "N/A")])
    cleaned_df = clean(
        raw_df,
        LISTINGS,
        ["name", "license", "processed_date"],
        null_tokens=["None"],
        processed_date=JANUARY,
    )
    assert collect_rows(cleaned_df) == [(None, "N/A", JANUARY)]


def test_with_kinds_overrides_and_adds_columns(spark):
    raw_df = make_df(
        spark,
        "listing_url STRING, house_rules STRING",
        [("https://a.example/1", " no\npets ")],
    )
    dataset = LISTINGS.with_kinds(listing_url=Kind.PLAIN, house_rules=Kind.TEXT)
    assert collect_rows(clean(raw_df, dataset, raw_df.columns)) == [
        ("https://a.example/1", "no pets")
    ]


def test_clean_value_counts_matches_counts_of_cleaned_rows(spark):
    raw_df = make_df(
        spark,
        "listing_id STRING, price STRING",
        [("1", "$5"), ("1", "$5"), (" 1", "5.0"), (None, "x")],
    )
    assert_same_rows(
        count_by(clean_value_counts(raw_df, CALENDAR, raw_df.columns), *raw_df.columns),
        [("1", 5.0, 3), (None, None, 1)],
    )


def test_schemas_have_expected_column_counts():
    assert [len(dataset.schema) for dataset in (LISTINGS, CALENDAR, REVIEWS)] == [
        82,
        9,
        8,
    ]


@pytest.mark.parametrize(
    "text", ["it's", "a\\%b\\", "${spark.app.name}", "\\u0041\n", ""]
)
def test_literal_escapes_special_characters(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text

"""Test the standard market analyses on a dataset small enough to verify by hand."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from staymart.functions import exact
from staymart.functions.expressions import named_columns
from staymart.market import analyses
from tests.builders import make_df
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def listings(spark):
    schema = """id STRING, name STRING, host_id STRING, host_name STRING, neighbourhood_cleansed STRING,
        property_type STRING, room_type STRING, accommodates INT, number_of_reviews INT, review_scores_rating DOUBLE"""
    rows = [
        ("1", "Loft", "h1", "Ana", "Beach", "Flat", "Entire", 2, 3, 5.0),
        ("2", "Studio", "h1", "Ana", "Beach", "Flat", "Entire", 2, 1, 4.0),
        ("3", "Room", "h2", "Bo", "Beach", "House", "Private", 1, 0, None),
        ("4", "Villa", "h2", "Bo", "Hill", "House", "Entire", 8, 0, 3.0),
        ("5", None, None, None, None, "Flat", "Private", None, None, None),
    ]
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def calendar(spark):
    rows = [
        ("1", date(2025, 3, 19), "true", 100.0),
        ("1", date(2025, 3, 20), "false", 100.0),
        ("1", date(2025, 3, 21), "true", 130.0),
        ("2", date(2025, 3, 19), "false", 200.0),
        ("2", date(2025, 3, 20), "true", None),
        ("3", date(2025, 3, 19), None, 0.0),
        ("3", date(2025, 3, 20), "true", 50.0),
        ("5", date(2025, 3, 19), "true", 80.0),
        ("9", None, "true", 999.0),
    ]
    return make_df(
        spark,
        "listing_id STRING, calendar_date DATE, available STRING, price DOUBLE",
        rows,
    )


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [
        ("1", "r1", date(2025, 1, 5), "u1", "Uma"),
        ("1", "r2", date(2025, 2, 10), "u2", "Vic"),
        ("2", "r3", date(2025, 1, 20), "u1", "Uma"),
        ("2", "r4", None, "u1", "Uma"),
        ("2", "r5", date(2024, 12, 31), None, None),
        ("4", "r6", date(2025, 2, 11), "u1", "Uma"),
    ]
    return make_df(
        spark,
        "listing_id STRING, id STRING, review_date DATE, reviewer_id STRING, reviewer_name STRING",
        rows,
    )


def test_mean_price_is_not_a_mean_of_listing_means(listings, calendar):
    actual_df = analyses.price_by_room_and_neighbourhood(listings, calendar)
    assert collect_rows(actual_df) == [
        ("Entire", "Beach", 132.5, 2),
        ("Private", "Beach", 50.0, 1),
    ]


def test_duplicate_listing_rows_affect_mean_but_not_count(listings, calendar):
    actual_df = analyses.price_by_room_and_neighbourhood(
        listings.union(listings.filter("id = '2'")), calendar, limit=1
    )
    assert collect_rows(actual_df) == [("Entire", "Beach", 146.0, 2)]


def test_null_availability_is_included_in_denominator(calendar):
    assert collect_rows(analyses.daily_availability(calendar)) == [
        (date(2025, 3, 19), 4, 2, 50.0),
        (date(2025, 3, 20), 3, 2, 66.67),
        (date(2025, 3, 21), 1, 1, 100.0),
    ]


def test_joined_and_true_review_counts_rank_differently(listings, calendar, reviews):
    joined_counts_df = analyses.most_reviewed_listings(listings, calendar, reviews)
    assert collect_rows(joined_counts_df) == [
        ("1", "Loft", 6, 110.0),
        ("2", "Studio", 3, 200.0),
    ]
    true_counts_df = analyses.most_reviewed_listings_true_count(
        listings, calendar, reviews
    )
    assert collect_rows(true_counts_df) == [
        ("2", "Studio", 3, 200.0),
        ("1", "Loft", 2, 110.0),
    ]


def test_most_active_reviewers_exclude_undated_and_anonymous_reviews(reviews):
    assert collect_rows(analyses.most_active_reviewers(reviews)) == [
        ("u1", "Uma", 3, date(2025, 1, 5), date(2025, 2, 11)),
        ("u2", "Vic", 1, date(2025, 2, 10), date(2025, 2, 10)),
    ]


def test_ties_are_broken_by_the_group_keys(listings):
    actual_df = analyses.property_types_by_neighbourhood(listings)
    assert collect_rows(actual_df) == [
        ("Beach", "Flat", 2),
        ("Beach", "House", 1),
        ("Hill", "House", 1),
    ]


def test_price_by_capacity_excludes_zero_prices(listings, calendar):
    actual_df = analyses.price_by_capacity_and_room(listings, calendar)
    assert collect_rows(actual_df) == [(2, "Entire", 132.5, 2), (1, "Private", 50.0, 1)]


def test_least_reviewed_listings_include_zero_prices(listings, calendar):
    actual_df = analyses.least_reviewed_listings(listings, calendar)
    assert collect_rows(actual_df) == [
        ("3", "Room", 0, 25.0),
        ("2", "Studio", 1, 200.0),
        ("1", "Loft", 3, 110.0),
    ]


def test_host_rating_is_weighted_by_priced_nights(listings, calendar):
    assert collect_rows(analyses.multi_listing_hosts(listings, calendar)) == [
        ("h1", "Ana", 132.5, 2, 4.75)
    ]


def test_overview_ignores_calendar_rows_without_a_listing(listings, calendar):
    assert collect_rows(analyses.market_overview(listings, calendar)) == [
        (4, 94.29, 0.0, 200.0, 2, 1, 2)
    ]


def test_neighbourhood_threshold_is_inclusive(listings, calendar):
    assert collect_rows(analyses.priciest_neighbourhoods(listings, calendar)) == []
    actual_df = analyses.priciest_neighbourhoods(listings, calendar, min_listings=3)
    assert collect_rows(actual_df) == [("Beach", 3, 116.0, 50.0, 200.0)]


def test_review_volume_is_sorted_by_month_descending(reviews):
    assert collect_rows(analyses.monthly_review_volume(reviews)) == [
        ("2025-02", 2),
        ("2025-01", 2),
        ("2024-12", 1),
    ]


def compute_exact_means(spark, rows) -> dict:
    values_df = make_df(
        spark, "key INT, value DOUBLE, copies BIGINT", rows
    ).repartition(3)
    return dict(
        collect_rows(
            values_df.groupBy("key")
            .agg(*named_columns(total=exact.total("value", "copies")))
            .selectExpr("key", exact.mean("total"))
        )
    )


def test_exact_mean_rounds_half_a_cent_away_from_zero(spark):
    rng = random.Random(2)
    pairs = [
        [Decimal(rng.randrange(-(10**digits), 10**digits)) / 100 for _ in range(2)]
        for digits in (3, 6, 13) * 200
    ]
    actual = compute_exact_means(
        spark,
        [
            (key, float(value), 10**9)
            for key, pair in enumerate(pairs)
            for value in pair
        ],
    )
    assert actual == {
        key: float((sum(pair) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, pair in enumerate(pairs)
    }


def test_exact_mean_handles_extreme_and_null_values(spark):
    rows = [
        (1, 1.004999999999, 1),
        (2, 1e30, 1),
        (2, 5.0, 3),
        (3, None, 4),
        (4, 1.005, 10**15),
        (4, 1.0, 1),
    ]
    assert compute_exact_means(spark, rows) == {1: 1.0, 2: 2.5e29, 3: None, 4: 1.0}


def test_exact_mean_preserves_precision_and_avoids_catastrophic_cancellation(spark):
    expected = {
        (1.0049999999999,): 1.0,
        (-1.0049999999999,): -1.0,
        (1.0049999999999, 1.0050000000001): 1.01,
        (0.01, -1e-25): 0.0,
        (1e15, -1e15, 0.075): 0.03,
        (9e14, -9e14, 0.075): 0.03,
        (3e30, -1e30, -2e30, 0.02): 0.01,
        (1e300, -1e300, 0.075): 0.03,
        (1000000000000000.5, -999999999999999.0): 0.75,
    }
    actual = compute_exact_means(
        spark,
        [(key, value, 3) for key, values in enumerate(expected) for value in values],
    )
    assert actual == dict(enumerate(expected.values()))


def test_divide_rounded_avoids_double_rounding(spark):
    amounts_df = make_df(
        spark,
        "amount DOUBLE, count INT",
        [(1.0049999999999, 1), (2.01, 2), (1e-30, 3), (1e300, 4)],
    )
    assert collect_rows(
        amounts_df.selectExpr(exact.divide_rounded("amount", "count"))
    ) == [(1.0,), (1.01,), (0.0,), (2.5e299,)]
